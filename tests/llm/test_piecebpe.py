"""Piece encoding against the sentencepiece library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import sentencepiece

from marquee.llm import piecebpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Odd texts: missing and empty, only spaces, runs of spaces, control characters, text that reads like special pieces.
TEXTS = [None, "", " ", "   ", " a  b ", "one\ntwo\r\n\tthree", "<s> </s> <unk> <0x41>", "▁ ▁▁ x▁y", "\x00\x1c", "漢字かな 😀 é é", "1234567 3.14", "the " * 30000, "漢字" * 100000]


def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_match_the_library(spark):
    model = library()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, "repeated id", "x")], "doc_id long, text string, ids string")
    encoded = piecebpe.encode_texts(docs, MODEL)
    ids = {(row["doc_id"], tuple(row["ids"])) for row in encoded.collect()}
    expected = {(row["doc_id"], tuple(model.encode(row["text"] or "", add_bos=True, add_eos=True))) for row in docs.collect()}
    assert ids == expected
    decoded = {(row["doc_id"], row["text"]) for row in piecebpe.decode_ids(encoded, MODEL).collect()}
    assert decoded == {(doc_id, model.decode(list(own))) for doc_id, own in expected}


def test_digests_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "hello world")], "doc_id long, text string")
    rows = {row["doc_id"]: row for row in piecebpe.round_trip_digests(docs, MODEL).collect()}
    packed = np.array(library().encode("hello world", add_bos=True, add_eos=True), "<u4").tobytes()
    assert rows[1]["n_tokens"] == len(packed) // 4 and rows[1]["ids_sha256"] == hashlib.sha256(packed).hexdigest()
    assert rows[1]["decoded_sha256"] == hashlib.sha256(b"hello world").hexdigest()
    assert rows[None]["n_tokens"] == 2
    assert piecebpe.encode_texts(docs.limit(0), MODEL).count() == piecebpe.round_trip_digests(docs.limit(0), MODEL).count() == 0


def test_random_pieces_encode_and_random_ids_decode_like_the_library():
    model, codec = library(), piecebpe.load_codec(MODEL)
    chance = random.Random(5)
    pieces = sorted(codec.ids)
    for _ in range(3000):
        text = "".join(chance.choices(pieces, k=chance.randint(1, 30))).replace("▁", chance.choice([" ", "▁", "  "]))
        assert codec.encode(text) == np.array(model.encode(text), "<u4").tobytes(), repr(text)
        ids = [chance.randrange(300 if chance.random() < 0.5 else 32000) for _ in range(12)]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == model.decode(ids), ids
