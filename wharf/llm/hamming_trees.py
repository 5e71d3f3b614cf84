"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Each bit of a fingerprint is the vote of the hashes of all runs of three words.  Fingerprints within
the radius agree in two of five blocks of bits at least, so each choice of two blocks cuts the
fingerprints into shards, and every near pair meets in one.  A shard's fingerprints form a BK-tree:
the children of a node are keyed by their distance to it, and a search follows only the edges whose
distance lies within the radius of the query's own.  Trees go to the tasks that hold their shard, so
no fingerprint passes through the driver.  Shards above a size are cut into slices that meet two at a time.

A tree returns no pairs but each fingerprint's link to the first of its group, and a search leaves out
branches that hold only the query's own group, so dense groups stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.links import components
from wharf.session import checkpoint_root

SHINGLE, SEED = 3, 42
BITS, RADIUS = 64, 3
#: Blocks that near fingerprints agree in; there are as many more as the radius.
AGREEING = 2
#: Fingerprints of a shard that one tree holds; two slices of larger shards share one.
SLICE = 8192
#: Comparisons that a search makes at a time, about.
COMPARED = 1 << 22
VOTES = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text: bits that are set in over half the hashes of its shingles.

    Only A-Z are lower-cased.  A text of fewer than three words is one shingle; one without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, hashes.size, VOTES):
        part = hashes[start: start + VOTES].astype("<u8").view(np.uint8).reshape(-1, BITS // 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > hashes.size, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``name``, which replaces one of that name."""

    @F.pandas_udf("bigint")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=np.int64)

    return docs.withColumn(name, fingerprint_of(F.col(text).cast("binary")))


def unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; every member of a group points to its first one."""
    while True:
        first, second = group[a], group[b]
        apart = first != second
        if not apart.any():
            return
        a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        np.minimum.at(group, np.maximum(first, second), np.minimum(first, second))
        while (group[group] != group).any():
            group[:] = group[group]


class Forest:
    """BK-trees of the fingerprints of several shards, one tree for each run of equal ``shards``."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints, n = prints, prints.size
        starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
        self.root = np.repeat(starts, np.diff(np.r_[starts, n]))
        self.largest = int(np.diff(np.r_[starts, n]).max())
        waiting = np.flatnonzero(self.root != np.arange(n))
        at, self.parent, self.levels, edges = self.root[waiting], np.arange(n), [], []
        while waiting.size:
            edge = at * (BITS + 1) + self.distance(waiting, at)
            edge, first, place = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[first]
            self.parent[child] = at[first]
            self.levels.append(child)
            edges.append((edge, child))
            stays = np.ones(waiting.size, bool)
            stays[first] = False
            waiting, at = waiting[stays], child[place][stays]
        self.edges, self.children = (np.concatenate(x) for x in zip(*edges)) if edges else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def below(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest group in the branch under each node."""
        low, high = group.copy(), group.copy()
        for level in reversed(self.levels):
            np.minimum.at(low, self.parent[level], low[level])
            np.maximum.at(high, self.parent[level], high[level])
        return low, high

    def groups(self, radius: int) -> np.ndarray:
        """The first member of each fingerprint's group, linked by steps within the radius."""
        group = np.arange(self.prints.size)
        step = max(1, COMPARED // self.largest)
        for start in range(0, group.size, step):
            query = np.arange(start, min(start + step, group.size))
            node = self.root[query]
            low, high = self.below(group)
            while query.size:
                apart = self.distance(query, node)
                near = apart <= radius
                unite(group, query[near], node[near])
                first = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(apart - radius, 0))
                last = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(apart + radius, BITS), "right")
                many = last - first
                query = np.repeat(query, many)
                node = self.children[np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)]
                new = (group[low[node]] != group[query]) | (group[high[node]] != group[query]) | (low[node] != high[node])
                query, node = query[new], node[new]
        return group


def shard_links(radius: int):
    """A function from batches of ``shard, fingerprint``, ordered by shard, to the links ``a, b`` of each shard."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ended = rows["shard"] != rows["shard"].iloc[-1]
            rest = rows[~ended]
            yield from linked(rows[ended])
        if rest is not None:
            yield from linked(rest)

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
            first = Forest(rows["shard"].to_numpy(), prints).groups(radius)
            led = first != np.arange(first.size)
            yield pd.DataFrame({"a": prints[first[led]].view(np.int64), "b": prints[led].view(np.int64)})

    return links


def find_links(prints: DataFrame, radius: int = RADIUS, slice_size: int = SLICE) -> DataFrame:
    """Links ``a, b`` that join all of the different ``fingerprint`` within ``radius`` bits of each other to groups."""
    count = radius + AGREEING
    cuts = [BITS * k // count for k in range(count + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(cuts, cuts[1:])), AGREEING)]
    parts = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m))) for k, m in enumerate(masks)]
    shards = prints.select("fingerprint", F.explode(F.array(*parts)).alias("shard"))
    large = (shards.groupBy("shard").count().where(F.col("count") > slice_size)
                   .select("shard", F.ceil(F.col("count") / slice_size).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    sliced = (shards.join(large, "shard", "left").withColumn("own", own)
                    .withColumn("other", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("slices") - 1))))
                    .where("slices is null or own != other")
                    .select(F.when(F.col("slices").isNull(), F.col("shard")).otherwise(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))).alias("shard"), "fingerprint"))
    return sliced.repartition("shard").sortWithinPartitions("shard").mapInPandas(shard_links(radius), "a long, b long").distinct()


def near_groups(docs: DataFrame, key: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """``key, fingerprint, component_id`` of each row of ``docs``: the smallest key that links of near fingerprints lead to.

    Null and empty texts, and texts without words, have fingerprint 0 and are linked like any
    other.  Repeated rows stay.  Null keys never name a component, unless it has no others.
    """
    checkpoint_root(docs.sparkSession)
    known = add_fingerprints(docs.select(F.col(key), "text")).select(key, "fingerprint").checkpoint()
    single = known.groupBy("fingerprint").agg(F.min(key).alias("_first")).checkpoint()
    labels = components(find_links(single.select("fingerprint"), radius).checkpoint())
    placed = (single.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "_first", F.coalesce("label", "fingerprint").alias("label")))
    names = placed.groupBy("label").agg(F.min("_first").alias("component_id"))
    return known.join(placed.join(names, "label").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
