"""Group spelling variants: words that differ by one character, each led to its most frequent form.

Near words are found exactly, by PartEnum signatures.  A word's letters, each with its running
number in the word, are a binary vector.  One inserted or deleted character changes one position
of it, one replaced character two.  The positions are parted in ``_PARTS`` groups, so two near words
agree in all but two groups at most, and every choice of the other groups gives a signature to
join on.  One edit also leaves either the first or the last characters of a word alone, so each
signature is joined once with either end.  The edit distance of what joins is then checked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.llm.components import stored
from tabular_ml.llm.words import by_bytes, mix

LETTERS = "A-Za-zÀ-ÿ"

_PARTS = 5
_COUNTED_TOGETHER = 200_000  # different words that a task counts before it hands them on
_LETTER_BITS = np.uint64(21)  # a Unicode code point


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, letters: str = LETTERS, min_length: int = 1) -> DataFrame:
    """How often each run of ``letters`` (a regex class) occurs in ``docs`` (text): word, n.

    A-Z count as lower case.  Runs of fewer than ``min_length`` characters are left out, null
    texts have none.
    """
    run = re.compile(f"[{letters}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["word", "n"])
            seen.clear()
            return out

        for batch in by_bytes(batches, "text"):
            for text in batch.column("text").to_pylist():
                seen.update(run.findall(lower_ascii(text or "")))
            if len(seen) > _COUNTED_TOGETHER:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of each word: its number, and a 64-bit hash of one choice of groups and one end.

    ``end`` characters are taken from either end; words are at least as long.
    """
    texts = words.to_pylist()
    length = np.array([len(w) for w in texts], np.int64)
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), length)
    order = np.lexsort((chars, owner))
    letter = chars[order]
    fresh = np.append(True, (letter[1:] != letter[:-1]) | (owner[1:] != owner[:-1]))[:len(letter)]
    place = np.arange(len(letter))
    number = (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64)
    position = mix(letter | number << _LETTER_BITS)
    groups = np.zeros((len(texts), _PARTS), np.uint64)
    np.add.at(groups, (owner, (position % np.uint64(_PARTS)).astype(np.int64)), mix(position, 1))
    groups = np.stack([mix(groups[:, k], 2 + k) for k in range(_PARTS)])
    first = np.cumsum(length) - length
    ends = [np.zeros(len(texts), np.uint64) for _ in range(2)]
    for i in range(end):
        for side, at in enumerate((first + i, first + length - 1 - i)):
            ends[side] = mix(ends[side] + chars[at], 10 + side)
    hashes = [groups[list(kept)].sum(axis=0) + side
              for kept in combinations(range(_PARTS), _PARTS - 2) for side in ends]
    return np.tile(np.arange(len(texts)), len(hashes)), np.concatenate(hashes)


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """All pairs of ``words`` (word: different, not null, of ``min_length`` characters or more) that
    differ by exactly one inserted, deleted or replaced character: word, near, in both directions."""
    end = min_length // 2

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "word", 1 << 20):
            column = batch.column("word")
            owner, hashes = signatures(column, end)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), column.take(pa.array(owner))],
                                             ["signature", "word"])

    signed = stored(words.select("word").mapInArrow(sign, "signature long, word string"), "signatures")
    a, b = signed.alias("a"), signed.alias("b")
    one_edit = ((F.col("a.word") < F.col("b.word"))
                & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
                & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & one_edit)
             .select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct())
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("_p")).select("_p.*")


def _last_forms(links: DataFrame, steps: int) -> DataFrame:
    """Follow ``links`` (word, form) to their ends, twice as far each time: word, root."""
    reached = links.select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, steps))))):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = stored(reached.join(onward, "root", "left")
                         .select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return reached


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                      letters: str = LETTERS) -> DataFrame:
    """The words of ``docs`` (text; other columns are ignored) with the form each is a variant of.

    Words have ``min_length`` (2 or more) characters and ``min_count`` occurrences at least.  Returns
    word, n (occurrences), n_near (words one edit away), form (the most frequent of those, the first in
    code-point order of equals, if it occurs at least ``ratio`` > 1 times as often; else null), form_n,
    and root (the last form reached from word to form; the word itself without one).  Null and empty
    texts have no words; repeated rows count again; an empty table gives no rows.
    """
    if min_length < 2 or ratio <= 1:
        raise ValueError("min_length must be 2 or more and ratio greater than 1")
    words = stored(word_counts(docs, letters, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words, min_length)
    best = (near.join(words.select(F.col("word").alias("near"), F.col("n").alias("_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("_n")).alias("n"), "near")).alias("_best")))
    frequent = -F.col("_best.n") >= ratio * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("_best.near")).alias("form"),
        F.when(frequent, -F.col("_best.n")).alias("form_n")), "forms")
    # Every step multiplies the count, which bounds the number of steps.
    most = known.agg(F.max("n")).first()[0] or min_count
    roots = _last_forms(known.where("form is not null"), math.floor(math.log(most / min_count, ratio)) + 1)
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
