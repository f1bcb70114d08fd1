"""Encode texts with a SentencePiece model, keeping the bytes of the text that each piece stands for.

The text is normalised here: at every place the longest entry of the model's compiled character map
is replaced, and each byte of the result remembers where it came from.  The model then parts the
normalised text, each word once where its pieces allow that, and the widths of the pieces lead back to the original bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tabular_ml.llm.words import by_bytes

SPACE = "▁"  # how pieces write a space

_KEPT_WORDS = 300_000  # parted words that a task remembers
_LONGEST_KEPT = 64

_Kind = ModelProto.SentencePiece
_WITH_TEXT = (_Kind.NORMAL, _Kind.USER_DEFINED)


def _character_width(byte: int) -> int:
    """Bytes of the UTF-8 character that starts with ``byte``, 0 if none does."""
    return 1 if byte < 0x80 else 0 if byte < 0xC0 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4


class CharacterMap:
    """Replacements of byte strings, from a compiled map: a double-array trie, then the replacements.

    A trie node is a 32-bit number: bits 0-7 hold the byte that leads to it, bit 8 whether a key ends
    there, bits 10 and up the distance of its children (times 256 if bit 9 is set).  A key's end holds
    the position of its replacement, which a zero byte ends.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.nodes = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.values = compiled[4 + size:]
        self.starting: dict[str, bool] = {}

    @staticmethod
    def _children(node: int) -> int:
        return (node >> 10) << (8 if node & 512 else 0)

    def _step(self, at: int, byte: int) -> int | None:
        """From the children at ``at``, the place of the one for ``byte``."""
        at ^= byte
        return at if at < len(self.nodes) and self.nodes[at] & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest key that ``data`` has at ``start``."""
        at, found = self._children(self.nodes[0]), None
        for i in range(start, len(data)):
            if (place := self._step(at, data[i])) is None:
                break
            at = place ^ self._children(self.nodes[place])
            if self.nodes[place] & 256:
                found = i + 1, self.nodes[at] & 0x7FFFFFFF
        if found is None:
            return None
        end, value = found
        return end, self.values[value:self.values.index(b"\0", value)]

    def starts_key(self, character: str) -> bool:
        """Whether a key starts with this character."""
        if character not in self.starting:
            at = self._children(self.nodes[0])
            for byte in character.encode():
                if (place := self._step(at, byte)) is None:
                    break
                at = place ^ self._children(self.nodes[place])
            self.starting[character] = place is not None
        return self.starting[character]

    def edits(self, text: str, data: bytes) -> list[tuple[int, int, bytes]]:
        """(start, end, replacement) of all keys in ``data``, the bytes of ``text``."""
        if not self.nodes:
            return []
        first = sorted(c for c in set(text) if self.starts_key(c))
        out, done = [], 0
        for match in re.finditer(b"|".join(re.escape(c.encode()) for c in first), data) if first else ():
            start = match.start()
            if start >= done and (found := self.longest(data, start)):
                done = found[0]
                out.append((start, *found))
        return out


class PieceEncoder:
    """Encode and decode texts with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.whole = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        self.map = CharacterMap(proto.normalizer_spec.precompiled_charsmap)
        self.rules = ModelProto.FromString(model).normalizer_spec
        self.space_last = proto.trainer_spec.treat_whitespace_as_suffix
        # Bytes that a piece stands for; of byte pieces, only those of the character that one starts.
        self.widths = np.array([len(p.piece.encode()) if p.type in _WITH_TEXT else 0 for p in proto.pieces], np.int32)
        self.spelled = np.array([_character_width(int(p.piece[3:5], 16)) if p.type == _Kind.BYTE else 0
                                 for p in proto.pieces], np.int32)
        # Words can be parted alone if no piece has a space after another character.
        by_word = not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if by_word else "(?s:.+)")
        self.known: dict[str, bytes] = {}
        # The same model, for texts that are normalised already.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self.part = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, a position in the bytes of ``text``."""
        data = text.encode()
        source, chunks, done = [], [], 0
        for start, end, new in self.map.edits(text, data):
            chunks += data[done:start], new
            source += np.arange(done, start), np.full(len(new), start)
            done = end
        data, source = b"".join([*chunks, data[done:]]), np.concatenate([*source, np.arange(done, len(data) + 1)])
        if self.rules.remove_extra_whitespaces:
            space = np.frombuffer(data, np.uint8) == 0x20
            kept = np.flatnonzero(~(space & np.append(True, space[:-1])[:len(space)]))
            data, source = np.frombuffer(data, np.uint8)[kept].tobytes(), source[np.append(kept, len(data))]
        mark = SPACE if self.rules.escape_whitespaces else " "
        if mark != " ":
            widths = np.where(np.frombuffer(data, np.uint8) == 0x20, len(mark.encode()), 1)
            source = np.append(np.repeat(source[:-1], widths), source[-1])
        out = data.decode().replace(" ", mark)
        more = len(mark.encode())
        if self.rules.remove_extra_whitespaces:
            extra = len(out) - len(out.rstrip(mark))
            out, source = out[:len(out) - extra], source[:len(source) - more * extra]
        if self.rules.add_dummy_prefix and (data if self.space_last else out):
            if self.space_last:
                return out + mark, np.append(source, [source[-1]] * more)
            return mark + out, np.append([source[0]] * more, source)
        return out, source

    def text(self, ids: list[int] | None) -> str:
        """The text that ``ids`` give."""
        return self.whole.decode(ids) if ids else ""

    def _parted(self, text: str) -> np.ndarray:
        """The pieces of a normalised text: each one's id, and how many bytes of the text it stands for."""
        ids = np.array(self.part(text), np.int32)
        widths = self.widths[ids]
        first = np.flatnonzero(self.spelled[ids])
        of_character = self.spelled[ids[first]]
        widths[first + of_character - 1] = of_character
        if widths.sum() != len(text.encode()):  # unknown characters, whose ids do not tell their width
            widths = np.diff([0, *(p.end for p in self.part(text, return_type="proto").pieces)])
        return np.stack([ids, widths.astype(np.int32)], axis=1)

    def _learn(self, words: list[str]) -> None:
        """Part new words, all in one text, where each after the first starts with a space."""
        pieces = self._parted("".join(words))
        starts = np.cumsum([0, *[len(w.encode()) for w in words]])
        cuts = (np.searchsorted(np.cumsum(pieces[:, 1]) - pieces[:, 1], starts) * pieces.itemsize * 2).tolist()
        data = pieces.tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in pairwise(cuts)], strict=True))

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``text``, and the positions in its UTF-8 bytes that bound their pieces (one more).

        Pieces without text of their own have no bytes: the space that some models put first, and all
        but the last of the pieces that spell one character or replacement.
        """
        normal, source = self.normalize(text)
        words = self.words.findall(normal)
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self._learn(new)
        pieces = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32).reshape(-1, 2)
        for word in new:
            if len(word) > _LONGEST_KEPT:
                del self.known[word]
        return pieces[:, 0], source[np.append(0, np.cumsum(pieces[:, 1]))].astype(np.int32)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text; other columns are ignored): doc_id, ids, bounds.

    The driver reads the model file and ships it.  Piece i of a text stands for its UTF-8 bytes from
    bounds[i] to bounds[i + 1].  With ``decoded``, a column of that name holds the text that the ids give.
    Null and empty texts have no ids; every row gives one, also repeated ones.
    """
    model = _model_bytes(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in by_bytes(batches, "text", 2 << 20):
            found = [pieces(text or "") for text in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id")}
            for name, values in zip(("ids", "bounds"), zip(*found, strict=True), strict=True):
                at = np.cumsum([0, *map(len, values)]).astype(np.int32)
                columns[name] = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(values)))
            if decoded:
                columns["decoded"] = pa.array([pieces.text(ids.tolist()) for ids, _ in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, bounds array<int>" + ", decoded string" * decoded))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts that the model gives for ``encoded`` (doc_id, ids; other columns are ignored): doc_id, decoded.

    Null and empty ids give an empty text.
    """
    model = _model_bytes(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(model).text(ids.as_py()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "decoded": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, decoded string")
