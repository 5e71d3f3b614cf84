"""Similarity join of texts on word shingles with a MinHash LSH forest and exact verification.

Each text has a signature of min-hashes for every tree of the forest.  Texts whose signatures begin
alike share a branch.  The forest first matches long prefixes; from the similarities of the links
that it has found it estimates how many it has missed, and it shortens the prefix until few enough
are.  In a branch each text is compared with the lowest and highest text only, so a branch of n texts
gives 2n candidates, not n squared.  Candidates are verified on their full shingle sets, and verified
links are joined to classes.  Equal texts are one node throughout.

A branch whose texts end in several classes may hold links that its two ends do not show.  The texts
of such branches, few in most corpora, are joined exactly:  two similar texts share one of their
rarest shingles, by the number of these texts that hold them.

Two similar texts are always of one class, so the links of a text are counted by comparing it with all
texts of its class.  Large classes are cut into blocks, and each pair of blocks is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.links import components
from wharf.session import checkpoint_root

SHINGLE = 5
TREES = 16
#: Lengths of the prefixes that the forest may match, in the order that it tries them.
DEPTHS = (6, 5, 4)
SIMILARITY, RECALL = 0.8, 0.9999
#: Texts whose hashes are sent to every task rather than shuffled; they take 8 bytes each.
SMALL = 1 << 20
#: Room for rounding when sizes are compared with bounds.
ROUNDING = 1e-6
#: Shingles that are hashed at a time, which bounds the memory of a long text.
BLOCK = 1 << 13
#: Shingles in a block of texts whose links are counted together.
BLOCK_SHINGLES = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """A 64-bit hash of each run of five words; a shorter text is one run, one without words has none."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(words) - SHINGLE + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        runs = runs * ODD + hashes[k: k + count]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def branches(text: str | None, factors: np.ndarray, shifts: np.ndarray) -> list[int] | None:
    """Keys of the branches that a text lies in: one of each tree, for each prefix length in turn."""
    runs = shingles(text)
    if not runs.size:
        return None
    signature = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, runs.size, BLOCK):
        part = runs[None, start: start + BLOCK] * factors[:, None]
        part += shifts[:, None]
        np.minimum(signature, part.min(axis=1), out=signature)
    signature = signature.reshape(TREES, max(DEPTHS))
    key = np.arange(1, TREES + 1, dtype=np.uint64) * ODD
    keys = {}
    for d in range(max(DEPTHS)):
        key = (key ^ signature[:, d]) * ODD
        key ^= key >> np.uint64(32)
        keys[d + 1] = key
    return np.concatenate([keys[d] for d in DEPTHS]).view(np.int64).tolist()


def jaccard(a: str | None, b: str | None) -> float:
    """Similarity of two texts' shingle sets; 0 if either has none."""
    first, second = np.unique(shingles(a)), np.unique(shingles(b))
    both = np.intersect1d(first, second, assume_unique=True).size
    return both / (first.size + second.size - both) if both else 0.0


def sign(texts: DataFrame) -> DataFrame:
    """``node, keys``: the branches of each text that has words."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 1 << 63, TREES * max(DEPTHS), dtype=np.uint64) | np.uint64(1)
    shifts = random.integers(0, 1 << 63, TREES * max(DEPTHS), dtype=np.uint64)

    @F.pandas_udf("array<bigint>")
    def branches_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([branches(t, factors, shifts) for t in batch], dtype=object)

    return texts.select("node", branches_of("text").alias("keys")).checkpoint()


def leaves_at(signed: DataFrame, depth: int) -> DataFrame:
    """``node, branch`` of all texts for one prefix length."""
    return signed.select("node", F.explode(F.slice("keys", DEPTHS.index(depth) * TREES + 1, TREES)).alias("branch"))


def with_company(texts: DataFrame, signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` and ``signed``, each text once, without those that are alone in all their branches."""
    leaves = leaves_at(signed, DEPTHS[-1])
    shared = leaves.groupBy("branch").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low != _high").select("branch")
    nodes = leaves.join(shared, "branch").select("node").distinct().checkpoint()
    if nodes.count() <= SMALL:
        nodes = F.broadcast(nodes)
    return (texts.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")).checkpoint(),
            signed.join(nodes, "node", "left_semi").dropDuplicates(["node"]).checkpoint())


def pairs_with_ends(leaves: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each text with the lowest and highest text of its branches."""
    ends = leaves.groupBy("branch").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    return (leaves.join(ends, "branch").select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
                  .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, alike``: the exact similarity of each pair."""

    @F.pandas_udf("double")
    def jaccard_of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([jaccard(x, y) for x, y in zip(a, b)], dtype=float)

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("_a")), "a")
                 .join(texts.select(F.col("node").alias("b"), F.col("text").alias("_b")), "b")
                 .select("a", "b", jaccard_of("_a", "_b").alias("alike")).checkpoint())


def recall_at(links: DataFrame, depth: int, similarity: float) -> float:
    """Estimated share of all links that prefixes of this length find.

    A link stands for as many as one over the chance that texts so alike share a branch.
    """
    chance = lambda alike: 1 - F.pow(1 - F.pow(alike, F.lit(depth)), F.lit(TREES))
    found = links.agg(F.count("*").alias("found"), F.sum(1 / chance(F.col("alike"))).alias("all")).first()
    return found["found"] / found["all"] if found["found"] else 1 - (1 - similarity**depth) ** TREES


def unsettled(leaves: DataFrame, labels: DataFrame) -> DataFrame:
    """``node, label`` of the texts in branches that hold several classes, and more texts than were all compared."""
    crowded = leaves.groupBy("branch").agg(F.count("*").alias("_texts")).where("_texts > 3").select("branch")
    placed = leaves.join(crowded, "branch").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = placed.groupBy("branch").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low != _high").select("branch")
    return placed.join(mixed, "branch").select("node", "label").distinct()


def pairs_by_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of texts with different labels that may be similar, by the rarest shingle they share.

    Shingles are ordered by the number of ``texts`` (node, label, text) that hold them.  Two similar
    texts share one of so many of their first that fewer than the least overlap follow, and what
    follows it in the shorter rest bounds how many they can share.
    """

    @F.pandas_udf("array<bigint>")
    def shingles_of(text: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t)).view(np.int64) for t in text], dtype=object)

    rows = texts.select("node", "label", F.explode(shingles_of("text")).alias("shingle")).checkpoint()
    held = rows.groupBy("shingle").agg(F.count("*").alias("held"), (F.min("label") != F.max("label")).alias("mixed"))
    ordered = rows.join(held, "shingle").groupBy("node", "label").agg(F.sort_array(F.collect_list(F.struct("held", "shingle", "mixed"))).alias("_all"))
    size = F.size("_all")
    first = F.slice("_all", F.lit(1), size - F.ceil(similarity * size - ROUNDING).cast("int") + 1)
    rare = (ordered.select("node", "label", size.alias("size"), F.posexplode(first).alias("at", "_run")).where("_run.mixed")
                   .select("node", "label", "size", "at", "_run.shingle").checkpoint())
    a, b = rare.alias("a"), rare.alias("b")
    most = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    least = (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - ROUNDING
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label")) & (most >= least))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def shared_shingles(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of ``sets`` has in common with each of ``others``."""
    common = np.intersect1d(np.concatenate(sets), np.concatenate(others))
    shared = np.zeros((len(sets), len(others)))

    def places(side: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows, runs = np.repeat(np.arange(len(side)), [s.size for s in side]), np.concatenate(side)
        held = np.isin(runs, common)
        at = np.searchsorted(common, runs[held])
        order = np.argsort(at, kind="stable")
        return rows[held][order], at[order]

    ends = places(sets), places(others)
    for start in range(0, common.size, BLOCK):
        tables = []
        for side, (rows, at) in zip((sets, others), ends):
            part = slice(*np.searchsorted(at, (start, start + BLOCK)))
            table = np.zeros((len(side), min(BLOCK, common.size - start)), np.float32)
            table[rows[part], at[part] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def count_links(texts: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node, n_links``: how many other texts of its class (``node, label``) each text is similar to.

    Every text meets every block of its class once, so a task holds two blocks however large the class is.
    """

    @F.pandas_udf("array<bigint>")
    def shingles_of(text: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t)).view(np.int64) for t in text], dtype=object)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        inside = rows["_low"].iat[0] == rows["_high"].iat[0]
        first = rows[rows["_block"] == rows["_low"]]
        second = first if inside else rows[rows["_block"] == rows["_high"]]
        if first.empty or second.empty:
            return pd.DataFrame({"node": [], "n_links": []}).astype("int64")
        shared = shared_shingles(list(first["_runs"]), list(second["_runs"]))
        sizes = [np.array([r.size for r in side["_runs"]], float) for side in (first, second)]
        alike = shared / (sizes[0][:, None] + sizes[1] - shared) >= similarity
        if inside:
            np.fill_diagonal(alike, False)
            return pd.DataFrame({"node": first["node"], "n_links": alike.sum(axis=1)})
        return pd.DataFrame({"node": pd.concat([first["node"], second["node"]]), "n_links": np.concatenate([alike.sum(axis=1), alike.sum(axis=0)])})

    members = classes.join(texts, "node").select("node", "label", shingles_of("text").alias("_runs")).checkpoint()
    sizes = members.groupBy("label").agg(F.count("*").alias("_texts"), F.ceil(F.sum(F.size("_runs")) / BLOCK_SHINGLES).cast("int").alias("_blocks"))
    placed = members.join(sizes, "label").withColumn("_block", F.pmod(F.xxhash64("node"), "_blocks").cast("int"))
    pairs = (placed.where("_texts > 2").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                   .select("label", "node", "_runs", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")))
    counted = pairs.groupBy("label", "_low", "_high").applyInPandas(compare, "node long, n_links long")
    # Two texts are a class by the link between them.
    couples = placed.where("_texts = 2").select("node", F.lit(1).cast("long").alias("n_links"))
    return counted.union(couples).groupBy("node").agg(F.sum("n_links").alias("n_links"))


def find_classes(texts: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """The class (``node, label``) of each text that may have links, and these texts, each once.

    ``texts`` holds ``node``, a hash of the text, and ``text``.
    """
    texts, signed = with_company(texts, sign(texts))
    compared = links = None
    for depth in DEPTHS:
        leaves = leaves_at(signed, depth)
        pairs = pairs_with_ends(leaves)
        new = verify(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), texts)
        compared = new.select("a", "b") if compared is None else compared.union(new.select("a", "b"))
        near = new.where(F.col("alike") >= similarity)
        links = near if links is None else links.union(near)
        if recall_at(links, depth, similarity) >= recall:
            break
    links = links.select("a", "b")
    labels = components(links)
    left = unsettled(leaves, labels).checkpoint()
    missed = verify(pairs_by_rare_shingles(left.join(texts, "node"), similarity), texts).where(F.col("alike") >= similarity).select("a", "b")
    # Classes that the missed links join are few beside the texts.
    of = lambda end: left.select(F.col("node").alias(end), F.col("label").alias(f"_{end}"))
    between = missed.join(of("a"), "a").join(of("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct().checkpoint()
    joined = components(between).select(F.col("node").alias("label"), F.col("label").alias("_joined"))
    classes = labels.union(left.select("node", "label")).distinct().join(joined, "label", "left").select("node", F.coalesce("_joined", "label").alias("label"))
    return classes.checkpoint(), texts


def _placed(docs: DataFrame, key: str, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``key, node, label, class_id`` of ``docs``, one row for each, and what ``find_classes`` gives."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(key, F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    classes, different = find_classes(texts.select("node", "text"), similarity)
    placed = texts.select(key, "node").join(classes, "node", "left").select(key, "node", F.coalesce("label", "node").alias("label"))
    names = placed.groupBy("label").agg(F.min(key).alias("class_id"))
    return placed.join(names, "label"), classes, different


def near_classes(docs: DataFrame, key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``key, class_id, n_links, text_hash, class_hash`` of ``docs``, one row for each.

    Texts that are equal, or linked by chains of similar texts, are one class; its id is its
    smallest key.  ``n_links`` counts the different texts that a text is similar to, copies once.  Null
    texts count as empty.  Texts without words are only alike if equal.  Null keys are ignored as
    class ids; a class with null keys only has a null id, and ``class_hash`` still tells it apart.
    """
    placed, classes, different = _placed(docs, key, similarity)
    return (placed.join(count_links(different, classes, similarity), "node", "left")
                  .select(key, "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("node").alias("text_hash"), F.col("label").alias("class_hash")))


def keep_one(docs: DataFrame, key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near copies: the one of the smallest key, null last.

    All columns stay, but for those whose names start with ``_near``.
    """
    first = F.min(F.struct(F.col(key).isNull().alias("_near_none"), F.col(key).alias("_near_key"), F.col("node").alias("_near_text")))
    kept = _placed(docs, key, similarity)[0].groupBy("label").agg(first.alias("_near_first")).select("_near_first._near_key", "_near_first._near_text")
    docs = docs.select(*[c for c in docs.columns if not c.startswith("_near")])
    hashed = docs.withColumn("_near_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    repeated = Window.partitionBy("_near_hash", key).orderBy(F.lit(1))
    return (hashed.join(kept, (F.col("_near_hash") == F.col("_near_text")) & F.col(key).eqNullSafe(F.col("_near_key")), "left_semi")
                  .withColumn("_near_row", F.row_number().over(repeated)).where("_near_row = 1").drop("_near_hash", "_near_row"))
