"""The whole corpus pipeline on invented documents."""

import os

import numpy as np
import pytest

from wharf.llm import sentencepiece_codec

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_documents_go_through_every_stage(spark, tmp_path):
    words = lambda k, n: " ".join(f"word{k}x{i}" for i in range(n))
    # Made-up texts: six with an insult, copies, and a made-up key.
    rows = [(i, words(i, 60), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(40 + i, words(100 + i, 30) + " you grobnik " + words(200 + i, 30), "en", "a", 0) for i in range(30)]
    rows += [(80, rows[3][1], "en", "b", 0), (81, rows[4][1] + " more", "en", "a", 0), (82, "password = Abcdefgh1234 " + words(300, 50), None, None, None)]
    rows += [(83, None, None, None, None), (84, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 40)) for i in range(70)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    kept = {r["doc_id"]: r["token_ids"] for r in result.collect()}
    assert not [i for i in kept if i in range(40, 70)] and not {80, 81} & set(kept)
    # The mix takes all of the source with the largest weight, and part of the others.
    assert set(range(0, 40, 2)) <= set(kept) and 82 in kept
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert codec.decode(kept[2]) == rows[2][1] and codec.decode(kept[82]).startswith("[secret] word300x0")
    assert np.frombuffer(kept[2], "<u4")[0] == 1
