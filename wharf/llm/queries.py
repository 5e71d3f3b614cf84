"""Corpus queries: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import (hamming_trees, line_rules, mixing, near_join, quality_model, ranked_search, secret_scan, sentencepiece_codec,
                       token_alignment, toxicity, url_rules)
from wharf.llm.texts import count_words
from wharf.session import checkpoint_root, table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """One label (0 or 1) per labelled document; of repeated ones the larger."""
    return (spark.read.parquet(table_path(tables_dir, "labels")).where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
                 .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias(label)))


def _fold(folds: int):
    """The fold of a document, from 0, by a checksum of its id; null ids are in none."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(-1))


def _predictions(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; fold 1 of 3 is held out from learning."""
    checkpoint_root(spark)
    held_out = _fold(3) == 1
    measured = _documents(spark, tables_dir).select("doc_id", quality_model.statistics_of("text").alias("vector")).checkpoint()
    learned = measured.where(~held_out).join(read_labels(spark, tables_dir, "quality"), "doc_id")
    model = quality_model.fit(learned, "vector", "quality")
    return _predictions(measured.withColumn("score", quality_model.score_with(model, "vector")), held_out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; fold 0 of 5 is held out from learning."""
    held_out = _fold(5) == 0
    learned = read_labels(spark, tables_dir, "toxic").where(~held_out)
    return _predictions(toxicity.add_toxicity(_documents(spark, tables_dir).select("doc_id", "text"), learned), held_out)


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    sentencepiece_codec.use_small_batches(spark)
    model = sentencepiece_codec.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode_documents(_documents(spark, tables_dir).select("doc_id", "text"), model)
    decoded = sentencepiece_codec.decode_documents(encoded, model)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of its sources takes, in the ratio 5 : 2 : 1 by turns, and in which slots."""
    rows = _documents(spark, tables_dir).select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                                F.xxhash64("doc_id", "text").alias("order"))
    return mixing.mix(rows).select("doc_id", "size", "source_size", "target", "taken", "copies", "slots", "at")


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    judged = line_rules.judge(_documents(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "boilerplate")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and digest of the known shapes, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind, *_ in secret_scan.SHAPES]
    return found.select("doc_id", *counts, F.sha2(secret_scan.list_spans(known), 256).alias("base_sha256"),
                        secret_scan.list_spans(F.col("secrets")).alias("spans"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url.

    ``rule`` names the site rule that decides; verdicts by wording leave it null.
    """
    judged = url_rules.judge_urls(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"))
    sites = [r.name for r in url_rules.SITE_RULES]
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(sites), F.col("rule")).alias("rule"), "verdict")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of each document, at a similarity of 0.8 on five-word shingles."""
    return near_join.near_classes(_documents(spark, tables_dir))


def document_near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, in hexadecimal, and the smallest id that steps of at most 3 differing bits lead to."""
    grouped = hamming_trees.near_groups(_documents(spark, tables_dir))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary go together in each document.

    The models are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in a folder, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    models = token_alignment.read_models(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    sentencepiece_codec.use_small_batches(spark)
    return token_alignment.link_counts(_documents(spark, tables_dir), models)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    sentencepiece_codec.use_small_batches(spark)
    return ranked_search.search(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
