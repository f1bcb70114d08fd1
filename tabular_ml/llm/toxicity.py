"""Score texts for toxicity with subword-bag embeddings and a linear softmax, trained in numpy.

A word is the average of the embeddings of its character n-grams (word edges included), so an
unseen misspelling shares most of its vectors with the word it hides.  The softmax turns that
average into a probability.  A text is as toxic as its most toxic word: an average over the whole
text would drown one insult in a long document.  Embeddings and softmax are trained jointly from
labels of whole texts, by taking a text as toxic if any of its words is.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.llm.words import PUNCTUATION, by_bytes, mix, words

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 8

_LEARNT = ("vectors", "weights", "bias")
_TRAINING = pa.schema([("text", pa.string()), ("toxic", pa.int32())])

_EDGE = 0x20
_LETTER = np.array([_EDGE if PUNCTUATION[b] or 48 <= b < 58 else b + 32 * (65 <= b < 91) for b in range(256)], np.uint64)
_GAPS = _LETTER == _EDGE


def word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets of each different word in the texts, and the words of each text.

    Returns the buckets, where each different word starts in them and its hash, then for every word
    of every text its number among the different ones and its text's number.
    """
    found = words(column, _GAPS, lower=True)
    different, keep, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    start, size = found.start[keep], (found.end - found.start)[keep]
    # Every word with an edge before and after, one behind the other.
    first = np.concatenate([[0], np.cumsum(size + 2)])
    letters = np.full(first[-1] + max(GRAMS), _EDGE, np.uint64)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    letters[np.repeat(first[:-1] + 1, size) + within] = _LETTER[found.data[np.repeat(start, size) + within]]
    left = np.repeat(first[1:], size + 2) - np.arange(first[-1])  # letters up to the word's end
    hashes, grams, places = np.zeros(first[-1], np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        hashes = hashes * np.uint64(0x100000001B3) + letters[n - 1:n - 1 + first[-1]] + np.uint64(1)
        if n in GRAMS:
            at = np.flatnonzero(left >= n)
            grams.append((mix(hashes[at], n) % np.uint64(BUCKETS)).astype(np.int32))
            places.append(at)
    order = np.argsort(np.concatenate(places), kind="stable")
    grams, places = np.concatenate(grams)[order], np.concatenate(places)[order]
    return grams, np.searchsorted(places, first[:-1]), different, word, found.owner()


def _averages(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each run of ``values``; every word has at least one n-gram."""
    return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))


class ToxicityModel:
    """Embeddings ``vectors`` and the softmax ``weights`` (one column for each class) with ``bias``."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        self.weights = draw.normal(0, 1, (DIMENSIONS, 2))
        self.bias = np.array([0.0, -5.0])

    def gram_scores(self) -> np.ndarray:
        """What each n-gram adds to the log odds of its word."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)

    def fit(self, texts: pa.Array, toxic: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.5,
            seed: int = 5) -> ToxicityModel:
        """Train on texts with labels 0 or 1, by AdaGrad on the log loss of whole texts."""
        parts, vocabulary, grams, sizes = [], np.zeros(0, np.uint64), [], []
        order = np.random.default_rng(seed).permutation(len(texts))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            found, starts, different, word, owner = word_grams(texts.take(pa.array(rows)))
            if len(starts):
                owner, word = np.divmod(np.unique(owner * len(starts) + word), len(starts))  # each word once a text
                parts.append((different, word.astype(np.int32), owner.astype(np.int32), toxic[rows]))
                new = ~np.isin(different, vocabulary)  # n-grams are kept once for each word of all texts
                vocabulary = np.append(vocabulary, different[new])
                counts = np.diff(np.append(starts, len(found)))
                grams.append(found[np.repeat(new, counts)])
                sizes.append(counts[new])
        if not parts:
            return self
        grams, sizes, by_hash = np.concatenate(grams), np.concatenate(sizes), np.argsort(vocabulary)
        first = np.cumsum(sizes) - sizes
        # einsum, as these products are too small to gain from the many threads that @ would start.
        seen_v, seen_w = np.full(BUCKETS, 1e-6), np.full(self.weights.shape, 1e-6)
        for _ in range(epochs):
            for different, word, owner, label in parts:
                known = by_hash[np.searchsorted(vocabulary, different, sorter=by_hash)]
                size = sizes[known]
                starts = np.cumsum(size) - size
                buckets = grams[np.repeat(first[known] - starts, size) + np.arange(size.sum())]
                along = self.weights[:, 1] - self.weights[:, 0]
                odds = _averages(np.einsum("ij,j", self.vectors, along)[buckets], starts) + self.bias[1] - self.bias[0]
                p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9))[word], len(label)))
                # Slope of the log loss by each word's log odds.
                text_slope = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
                slope = np.bincount(word, text_slope[owner], len(starts)) * p / len(label)
                by_gram = np.bincount(buckets, np.repeat(slope / size, size), BUCKETS)
                used = np.flatnonzero(by_gram)
                by_gram = by_gram[used]
                toward = np.einsum("i,ij", by_gram, self.vectors[used])
                step_w = np.stack([-toward, toward], 1)
                seen_v[used] += by_gram ** 2
                seen_w += step_w ** 2
                self.vectors[used] -= rate * (by_gram / np.sqrt(seen_v[used]))[:, None] * along / max(along @ along, 1e-9)
                self.weights -= 0.02 * rate * step_w / np.sqrt(seen_w)
        return self


def score_texts(column: pa.Array, gram_scores: np.ndarray, bias: float) -> np.ndarray:
    """The probability of the most toxic word of each text; 0 for texts without words."""
    grams, starts, _, word, owner = word_grams(column)
    top = np.full(len(column), -np.inf)
    if len(starts):
        np.maximum.at(top, owner, (_averages(gram_scores[grams], starts) + bias)[word])
    return 1 / (1 + np.exp(-np.clip(top, -700, 700)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, seed: int = 5) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1); other labels are ignored.

    At most ``max_rows`` labelled texts, half of them toxic where there are enough, are drawn by a
    hash of their id.  One task trains on their different words, as repeats teach nothing, and only the
    model reaches the driver.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, max_rows / 2 / count)).otherwise(share)
    drawn = known.where(draw < share).limit(max_rows)  # few enough to send to the texts
    plain = F.translate("text", ascii_uppercase, ascii_lowercase)
    different = F.array_join(F.array_distinct(F.split(plain, r"[\x00-`{-\x7F]+")), " ")
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", different.alias("text"), "toxic")
            .limit(max_rows).sortWithinPartitions("doc_id", "text"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(batches, _TRAINING)
        if found.num_rows:
            model = ToxicityModel(seed).fit(found.column("text").combine_chunks(), found.column("toxic").to_numpy())
            yield pa.RecordBatch.from_pylist([{name: getattr(model, name).tobytes() for name in _LEARNT}])

    model = ToxicityModel(seed)
    for row in rows.select("text", F.col("toxic").cast("int")).mapInArrow(train, ", ".join(f"{n} binary" for n in _LEARNT)).collect():
        for name in _LEARNT:
            setattr(model, name, np.frombuffer(row[name]).reshape(getattr(model, name).shape))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, which has a text column; null texts score as empty ones, 0.

    The text is dropped unless ``keep_text``; all other columns stay.
    """
    scores, bias = model.gram_scores(), float(model.bias[1] - model.bias[0])
    others = [c for c in docs.columns if c != "text" or keep_text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 2 << 20):
            values = score_texts(batch.column("text"), scores, bias)
            yield batch.select(others).append_column("score", pa.array(values))

    return docs.mapInArrow(score, docs.select(*others).withColumn("score", F.lit(0.0)).schema)
