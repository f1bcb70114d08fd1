"""Encoded pieces against the SentencePiece library.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tabular_ml.llm.piece_encoding import PieceEncoder, decode_documents, encode_documents
from tabular_ml.llm.queries import piece_model_path

ODD = ["", " ", "\n", " a ", "▁", "a\0b", "株式会社 ㍿", "ＡＢ①　Ⅳ ﷺ", "ｶﾞｷﾞ é̀", "<s> </s><unk>", "👨‍👩‍👧 𐍈", "a" * 5000, " " * 5000]


def made_up_texts() -> list[str]:
    draw = random.Random(5)
    return ODD + ["".join(draw.choice(" ab▁é中①ｶﾞﾞ　̀𐍈\n\tA") for _ in range(draw.randint(1, 14))) for _ in range(1500)]


def model(rule: str | None = None, extra: bool = False, last: bool = False, fallback: bool = True) -> bytes:
    """The installed model with another character map, other rules for spaces, or without byte pieces."""
    with open(piece_model_path(), "rb") as file:
        proto = ModelProto.FromString(file.read())
    if rule:
        rules = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).normalizer_spec
        proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = extra
    proto.trainer_spec.treat_whitespace_as_suffix = last
    if not fallback:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == piece.BYTE:
                piece.type = piece.UNUSED
    return proto.SerializeToString()


@pytest.mark.parametrize("options", [{}, {"rule": "nmt_nfkc", "extra": True}, {"rule": "nfkc_cf"}, {"fallback": False},
                                     {"rule": "nfkc", "extra": True, "last": True}], ids=str)
def test_ids_and_bytes_equal_those_of_the_library(options):
    spec = model(**options)
    library, own = SentencePieceProcessor(model_proto=spec), PieceEncoder(spec)
    for text in made_up_texts():
        ids, bounds = own(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in pieces], text
        assert list(zip(bounds[:-1], bounds[1:], strict=True)) == [(p.begin, p.end) for p in pieces], text


def test_documents_come_back_from_their_pieces(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts()[:200])] + [(None, None, None), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = encode_documents(docs, piece_model_path(), decoded=True)
    found = encoded.collect()
    library = SentencePieceProcessor(model_file=piece_model_path())
    want = [(doc, library.encode(text or "")) for doc, text, _ in rows]
    assert sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in found), key=str) == sorted(
        ((doc, ids, library.decode(ids) if ids else "") for doc, ids in want), key=str)
    again = decode_documents(encoded, piece_model_path()).collect()
    assert sorted(map(tuple, again), key=str) == sorted(((r["doc_id"], r["decoded"]) for r in found), key=str)
    assert encode_documents(docs.limit(0), piece_model_path()).isEmpty()
