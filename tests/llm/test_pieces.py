"""Piece encoding against the library's own, with the character maps that it ships."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clinilake.llm.pieces import PieceEncoder, encode_pieces, piece_digests, piece_model
from clinilake.llm.text import TextSlice

#: Letters, blanks, marks, characters that compose, widen, vanish or become several, and a zero byte.
CHARACTERS = "ab eE \t\n,.😀éé　ﬁ¨ \u0000​ｱﾞがﷺ▁½\u0001가가é"


def odd_texts() -> list[str | None]:
    pick = random.Random(3)
    made = ["".join(pick.choices(CHARACTERS, k=pick.randint(1, 30))) for _ in range(1500)]
    return [None, "", " ", "   ", "　", "\u0001", "▁", *made, *(f"a{chr(c)} b" for c in range(1, 0x3400)), "long " * 60_000]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("join_blanks", [False, True])
def test_ids_equal_those_of_the_library(rule, join_blanks):
    model = ModelProto.FromString(piece_model())
    if rule:
        shipped = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = shipped.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = join_blanks
    definition, texts = model.SerializeToString(), odd_texts()
    ids, starts, ends = PieceEncoder(definition).encode(TextSlice.of(pa.array(texts)))
    assert [i.tolist() for i in ids] == SentencePieceProcessor(model_proto=definition).encode([t or "" for t in texts])
    assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all() and (ends[1:] >= ends[:-1]).all()


def test_pieces_lead_back_to_the_text(spark):
    texts = [None, "", "Two  words", "é 😀\tx", "Two  words", "word " * 5000]
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, n_tokens int")
    library = SentencePieceProcessor(model_proto=piece_model())
    found = {r.doc_id: r for r in encode_pieces(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        row, data = found[doc_id], (text or "").encode()
        assert row.token_ids == library.encode(text or "") and row.decoded == (text or "")
        spans = [data[a:b] for a, b in zip(row.span_starts, row.span_ends)]
        assert b"".join(spans) == data
        for piece, span in zip(map(library.id_to_piece, row.token_ids[1:]), spans[1:]):
            assert piece == f"<0x{span[0]:02X}>" if piece.startswith("<0x") else piece.replace("▁", " ") == span.decode()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in piece_digests(docs).collect():
        ids, text = found[r.doc_id].token_ids, found[r.doc_id].decoded
        assert tuple(r)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text), len(text.encode()))


def test_no_documents(spark):
    assert piece_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
