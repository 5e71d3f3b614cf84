"""Quality and toxicity scores: held-out accuracy on the stored labels, and odd inputs."""

import numpy as np
import pandas as pd
import pytest

from wharf.llm import quality_model, queries, toxicity


@pytest.mark.parametrize("query, label, least", [(queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    scored = query(spark, f"{data_root}/sf0.01").toPandas()
    assert scored["score"].between(0, 1).all() and scored["doc_id"].is_unique
    labels = pd.read_parquet(f"{data_root}/sf0.01/labels.parquet")
    held = scored[scored["held_out"]].merge(labels, on="doc_id")
    assert (held["predicted"] == held[label]).mean() >= max(least, held[label].mean(), 1 - held[label].mean())


def test_discriminant_equals_gaussian_densities():
    rng = np.random.default_rng(1)
    d = quality_model.N_STATISTICS
    means, roots = rng.normal(size=(2, d)), [np.linalg.cholesky(np.cov(rng.normal(size=(d, 4 * d)))) for _ in range(2)]
    model = quality_model.Discriminant(means, np.linalg.inv(np.array(roots)), np.log([0.3, 0.7]) - [np.log(np.diag(r)).sum() for r in roots])
    x = rng.normal(size=(5, d))
    density = [p * np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(r @ r.T), x - m)) / np.sqrt(np.linalg.det(r @ r.T))
               for p, m, r in zip((0.3, 0.7), means, roots)]
    assert np.allclose(model.score(x), density[1] / (density[0] + density[1]))


def test_lexicon_finds_one_spelling_error_and_weighs_quotations():
    lexicon = toxicity.Lexicon(["idiot", "scum"])
    levels = {w: lexicon[w] for w in ("idiot", "idiots!", "(idiot)", "idoot", "idiiot", "idot", "odiot", "idea", "scum", "scam", "")}
    assert levels == {"idiot": 2, "idiots!": 2, "(idiot)": 2, "idoot": 1, "idiiot": 1, "idot": 1, "odiot": 0, "idea": 0, "scum": 2, "scam": 0, "": 0}
    assert lexicon.sums("you are an idiot")[0] > lexicon.sums('they wrote "idiot" there')[0] > lexicon.sums(None)[0] == 0


def test_scores_without_labels_and_with_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 4), (2, "word " * 50_000, 5)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.add_toxicity(docs, none).collect()] == [0.5] * 3
    vectors = docs.select("doc_id", quality_model.statistics_of("text").alias("v"))
    assert all(len(r["v"]) == quality_model.N_STATISTICS and np.isfinite(r["v"]).all() for r in vectors.collect())
    assert quality_model.fit(vectors.selectExpr("v", "1 as y").limit(0), "v", "y") == 0.5


def test_lexicon_keeps_every_term_that_passes(spark):
    rng = np.random.default_rng(3)
    # Invented words; each begins with four letters of its own.
    words = {toxic: [f"{chr(97 + i // 20)}{chr(97 + i % 20)}{mark}lmnop" for i in range(320)] for toxic, mark in ((1, "qx"), (0, "vw"))}
    rows = [(2 * i + toxic, " ".join(rng.permutation(words[toxic])), toxic) for i in range(60) for toxic in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert sorted(t[:4] for t in terms) == sorted(w[:4] for w in words[1])
