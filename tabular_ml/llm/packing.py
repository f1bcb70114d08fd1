"""Pack tokenized documents into as few fixed-size training sequences as possible.

The packing problem is solved on the histogram of piece lengths, which has at most ``capacity``
entries however large the corpus is.  Martello and Toth's dominance rules first fix every set of
one or two pieces that provably some best packing contains.  Best-fit places what remains.  The
solution is a small table of slots, and every piece finds its slot by its rank among the pieces
of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabular_ml.llm.words import by_bytes
from tabular_ml.session import new_work_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Pieces of one length that are ranked in one task.
_RANKED_TOGETHER = 200_000


# How byte-level BPE vocabularies part text before merging.
_GPT2_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# White space that is too long for tiktoken, which fails at about a million characters.
_LONG_GAP = re.compile(r"\s{10000}")


def _rank_encoding(spec: str) -> tiktoken.Encoding | None:
    """The same encoding for tiktoken, about four times as fast, if ids follow the merge order."""
    parsed = json.loads(spec)
    vocabulary, merges = parsed["model"].get("vocab"), parsed["model"].get("merges") or []
    if (parsed.get("normalizer") or (parsed.get("pre_tokenizer") or {}).get("type") != "ByteLevel"
            or parsed["pre_tokenizer"].get("add_prefix_space")):
        return None
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    if any(vocabulary.get(token) != 256 + i for i, token in enumerate(joined)):
        return None
    # Byte-level vocabularies write each byte as a printable character: the printable ones as
    # themselves, the rest as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {x["content"]: x["id"] for x in parsed.get("added_tokens", []) if x.get("special")}
    ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("ranks", pat_str=_GPT2_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def encoder(spec: str) -> Callable[[str], bytes]:
    """From a tokenizer file's text, a function from a text to its ids as little-endian 32-bit bytes.

    The names of special tokens in a text give those tokens, but none are added.
    """
    tokenizer, ranks = Tokenizer.from_str(spec), _rank_encoding(spec)

    def encode(text: str) -> bytes:
        if ranks and not _LONG_GAP.search(text):
            return array("I", ranks.encode(text, allowed_special="all")).tobytes()
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut documents longer than ``capacity`` tokens.

    ``tokenizer_json`` is the path of a tokenizer file; the driver reads it and ships its text.
    Every document ends with ``end_id``; a null text counts as empty and gives that id alone.
    Only longer documents are cut, into pieces of ``capacity`` with any shorter piece first.
    Repeated rows and null ids give pieces of their own.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = file.read()
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        for batch in by_bytes(batches, "text", 2 << 20):
            rows = []
            for doc, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = encode(text or "") + last
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(pairwise(edges))]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, offset).

    Pieces ``first rank + i`` of a length lie in sequence ``first sequence + i`` at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths = sorted(left)
    placed = dict.fromkeys(left, 0)
    slots: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def take(n: int, count: int, sequence: int, offset: int) -> None:
        slots.append((n, placed[n], count, sequence, offset))
        placed[n] += count
        left[n] -= count
        if not left[n]:
            lengths.remove(n)

    def fix(count: int, *parts: int) -> None:
        nonlocal sequences
        offset = 0
        for n in parts:
            take(n, count, sequences, offset)
            offset += n
        sequences += count

    changed = True
    while changed:
        changed = False
        for n in sorted(left, reverse=True):
            if not left[n]:
                continue
            room = capacity - n
            # A partner that fills the sequence dominates every other company of this piece.
            pairs = left[n] // 2 if room == n else min(left[n], left.get(room, 0))
            if pairs:
                fix(pairs, n, room)
                changed = True
            if not left[n]:
                continue
            others = lengths[:2] if left[lengths[0]] == 1 else [lengths[0]] * 2
            if lengths[0] > room:  # nothing fits beside it
                fix(left[n], n)
                changed = True
            elif 2 * n > capacity and sum(others) > room:  # one piece fits at most: the longest is best
                partner = lengths[bisect_left(lengths, room + 1) - 1]
                fix(min(left[n], left[partner]), n, partner)
                changed = True

    open_bins: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), by room
    for n in sorted(left, reverse=True):
        while left[n]:
            at = bisect_left(open_bins, (n, -1, -1))
            if at < len(open_bins):
                room, first, count = open_bins.pop(at)
                used = min(count, left[n])
                if used < count:
                    insort(open_bins, (room, first + used, count - used))
            else:
                room, first, used = capacity, sequences, max(1, left[n] // (capacity // n))
                sequences += used
            take(n, used, first, capacity - room)
            if room > n:
                insort(open_bins, (room - n, first, used))
    return slots


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, any more columns).

    ``pieces`` is read three times, so pass a stored table.  Lengths lie in 1 to ``capacity``;
    a length outside raises.  Sequences are numbered from 0 and have no gaps inside.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    slots = np.array(sorted(plan_slots(counts, capacity)), np.int64).reshape(-1, 5)
    salts = -(-sum(counts.values()) // _RANKED_TOGETHER) or 1
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (salted.groupBy("length", "_salt").count()
               .select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", F.hash(*pieces.columns))
    ranked = (salted.withColumn("_rank", F.row_number().over(within))
              .join(offsets, ["length", "_salt"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before") - 1).alias("_rank")))
    keys = slots[:, 0] * (1 << 44) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, length * (1 << 44) + rank, side="right") - 1]
            table = batch.drop_columns(["_rank"])
            yield (table.append_column("sequence_id", pa.array(slot[:, 3] + rank - slot[:, 1]))
                   .append_column("offset", pa.array(slot[:, 4])))

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text; other columns are ignored): one row per piece."""
    stored = new_work_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_json, capacity).write.parquet(stored)
    return pack(docs.sparkSession.read.parquet(stored), capacity)
