"""Ranked lexical search turned round: documents stream through an index of the searched items.

The index holds, for each term of the items, its weight and the items that have it, and goes to every
task.  Each batch of documents is scored against all items at once, and each task keeps the best
documents of every item in a heap of fixed size.  Spark then merges the heaps.  Items are taken in
blocks of bounded size, so the index stays small however many there are.

A term is a run of ASCII letters and digits and of all characters beyond ASCII; only A-Z are
lower-cased.  Scores are integers: rare terms weigh more, repeated terms count less each time, and
long documents are held back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of item texts whose terms one index holds.
BLOCK_BYTES = 1 << 24
#: Documents that are scored at a time; their scores for all items are in memory.
SCORED = 500
#: Maps capitals to small letters, and all that belongs to no term to a space.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(FOLD).split()


@dataclass(frozen=True)
class Index:
    """Terms of some items; the items of term t are ``items[starts[t]: starts[t + 1]]``."""

    ids: list
    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray


def build_index(ids: list, texts: list[list[bytes]]) -> Index:
    """Index of items by id; an item may have several texts."""
    held: dict[bytes, list[int]] = {}
    for item, parts in enumerate(texts):
        for term in sorted({t for text in parts for t in terms_of(text)}):
            held.setdefault(term, []).append(item)
    lengths = [len(items) for items in held.values()]
    return Index(ids, {t: k for k, t in enumerate(held)}, np.cumsum([0, *lengths]), np.array([i for items in held.values() for i in items], np.int64))


def item_blocks(items: DataFrame, key: str, block_bytes: int = BLOCK_BYTES) -> Iterator[Index]:
    """Indexes of all items, each over about ``block_bytes`` of texts; an item is in one of them only."""
    ids, texts, size = [], [], 0
    rows = items.where("text is not null").select(key, F.col("text").cast("binary").alias("text")).distinct().orderBy(key)
    for row in rows.toLocalIterator():
        if ids and row[0] == ids[-1]:
            texts[-1].append(bytes(row[1]))
        else:
            if size >= block_bytes:
                yield build_index(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(row[0])
            texts.append([bytes(row[1])])
        size += len(row[1])
    if ids:
        yield build_index(ids, texts)


def count_terms(texts: list[bytes | None], index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and (text, indexed term, occurrences) of all that the index holds."""
    sizes, found = np.zeros(len(texts), np.int64), []
    for k, text in enumerate(texts):
        terms = terms_of(text)
        sizes[k] = len(terms)
        known = np.fromiter((index.terms.get(t, -1) for t in terms), np.int64, len(terms))
        found.append(known[known >= 0] + k * len(index.terms))
    keys, times = np.unique(np.concatenate(found), return_counts=True)
    return sizes, keys // max(1, len(index.terms)), keys % max(1, len(index.terms)), times


def count_documents(docs: DataFrame, index: Index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and how many documents hold each indexed term."""
    width = len(index.terms)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width + 2, np.int64)
        for batch in batches:
            sizes, _, term, _ = count_terms(batch["text"].tolist(), index)
            total[:width] += np.bincount(term, minlength=width)
            total[width:] += np.count_nonzero(sizes), sizes.sum()
        yield pd.DataFrame({"at": np.arange(width + 2), "n": total})

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(counts, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(width + 2, np.int64)
    total[rows["at"]] = rows["n"]
    return int(total[width]), int(total[width + 1]), total[:width]


def score(texts: list[bytes | None], index: Index, weights: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Scores of texts (rows) for items (columns)."""
    sizes, text, term, times = count_terms(texts, index)
    held_back = np.array([10 + 90 * n * documents // max(1, terms) for n in sizes.tolist()], np.int64)
    parts = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * held_back[text]))
    many = np.diff(index.starts)[term]
    items = index.items[np.arange(many.sum()) + np.repeat(index.starts[term] - np.cumsum(many) + many, many)]
    # Sums stay far below 2**53, where doubles are exact.
    sums = np.bincount(np.repeat(text, many) * len(index.ids) + items, np.repeat(parts, many), len(texts) * len(index.ids))
    return sums.astype(np.int64).reshape(len(texts), len(index.ids))


def best_of(item: np.ndarray, doc: np.ndarray, points: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` entries of each item, highest first, equal ones by ascending document."""
    order = np.lexsort((doc, -points, item))
    starts = np.searchsorted(item[order], item[order])
    return order[np.arange(order.size) - starts < best]


def heaps(index: Index, weights: np.ndarray, documents: int, terms: int, best: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from batches of ``id, text`` to the best documents of each item in all of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        item, doc, points = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(index.ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), SCORED):
                part = batch.iloc[start: start + SCORED]
                scores = score(part["text"].tolist(), index, weights, documents, terms)
                row, column = np.nonzero(scores >= least)
                item, doc = np.r_[item, column], np.r_[doc, part["id"].to_numpy(np.int64)[row]]
                points = np.r_[points, scores[row, column]]
                kept = best_of(item, doc, points, best)
                item, doc, points = item[kept], doc[kept], points[kept]
                last = np.flatnonzero(np.bincount(item, minlength=least.size) == best)
                least[last] = points[np.searchsorted(item, last, "right") - 1]
        yield pd.DataFrame({"item": item, "doc": doc, "score": points})

    return run


def search(docs: DataFrame, items: DataFrame, best: int = 10, key: str = "doc_id", item_key: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_key, rank, key, score``: the ``best`` documents of each item with a score above 0.

    Equal scores rank by ascending key, a whole number.  Null texts have no terms, and items without
    terms no rows.  Several texts of one item count as one.  Documents without a key count in the
    statistics but are not returned; repeated documents are ranked one by one.
    """
    spark, found = docs.sparkSession, []
    id_type = items.schema[item_key].dataType.simpleString()
    for index in item_blocks(items, item_key, block_bytes):
        documents, terms, held = count_documents(docs, index)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
        heap = rows.mapInPandas(heaps(index, weights, documents, terms, best), "item long, doc long, score long")
        names = spark.createDataFrame([(k, i) for k, i in enumerate(index.ids)], f"item long, id {id_type}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = heap.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        found.append(ranked.join(F.broadcast(names), "item").select(F.col("id").alias(item_key), "rank", F.col("doc").alias(key), "score"))
    if not found:
        return spark.createDataFrame([], f"`{item_key}` {id_type}, rank int, `{key}` long, score long")
    return reduce(DataFrame.union, found)
