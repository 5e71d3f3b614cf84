"""The codec against the sentencepiece library, on invented texts."""

import os
import random
import time

import numpy as np
import pytest
import sentencepiece

from wharf.llm import sentencepiece_codec as codec


@pytest.fixture(scope="module")
def model():
    return codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def invented_texts():
    rng = random.Random(3)
    signs = "ab <>=-_/\\\n\t ▁éß中😀012xX{}"
    odd = ["", " ", "\n", " a ", "▁", "a▁b", "\x00\x01", "<s> </s> <0x41>", "0000011", "a" * 3000 + "b" * 2001, "x   y\r\n\r\n z"]
    return odd + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(1500)]


def test_ids_and_texts_equal_the_library(model):
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), invented_texts()
    own = codec.PieceCodec(model)
    for text, packed in zip(texts, own.encode(texts)):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert own.decode(packed) == library.decode(ids), text


def test_columns_keep_rows_and_treat_null_as_empty(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "two words", "z"), (3, "two words", "z")], "doc_id int, text string, token_ids string")
    rows = codec.decode_documents(codec.encode_documents(docs, model), model).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == ["", "", "two words", "two words"]
    assert rows[0]["token_ids"] == rows[1]["token_ids"] == np.array([1, 2], "<u4").tobytes()
    assert codec.encode_documents(docs.limit(0), model).count() == 0


def test_long_words_without_spaces(model):
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=model), codec.PieceCodec(model), random.Random(7)
    # Invented: base64 text, one repeated letter, and words without spaces in several scripts.
    texts = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=300_000)), "a" * 100_001,
             "".join(rng.choices(["the", "tion", "中", "é", "😀", "=="], k=30_000)), "x" * 2001 + " " + "end" * 900]
    start = time.monotonic()
    packed = own.encode(texts)
    assert time.monotonic() - start < 30
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == library.encode(texts, add_bos=True, add_eos=True)
    assert not own.known or max(map(len, own.known)) <= codec.REMEMBERED_CHARS
