"""From raw documents to token ids: stages that each take and return the documents table.

Toxic documents go, one document of each class of near copies stays, secrets are masked, sources
are mixed to their weights, and the last stage adds token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import mixing, near_join, secret_scan, sentencepiece_codec, toxicity
from wharf.llm.queries import read_labels
from wharf.llm.texts import count_words
from wharf.session import table_path, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    scored = toxicity.add_toxicity(docs, read_labels(spark, tables_dir, "toxic"))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_join.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts and ``n_chars`` brought up to date."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them, in the order of the mix."""
    return mixing.mixed_documents(docs, count_words(F.col("text")))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with packed ``token_ids`` in place of the text."""
    sentencepiece_codec.use_small_batches(spark)
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_codec.encode_documents(docs, model).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs, root = spark.read.parquet(table_path(tables_dir, "documents")), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
