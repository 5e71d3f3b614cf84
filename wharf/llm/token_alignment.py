"""Alignment of two tokenizers' tokens, and how well their ids go together over a corpus.

A byte-level BPE model (A) and a SentencePiece BPE model (B) cut the same text in different places.
Offsets where tokens of both end cut them into groups.  The groups are found by pointer jumping: every
token points to the overlapping token that reaches farthest right, and each step replaces a pointer by
the pointer of its target, so after few steps all tokens of a group point to its last one.

No token of either model crosses from a word to the space after it.  So a text is a row of units, each
a word with the spaces before it, and each different unit of a block of documents is aligned once.

Two ids are linked in a document if tokens of both share a group.  For the number of documents that
link a pair, blocks of documents count their own pairs first; they get the totals of those pairs back
and score their documents with them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import work_dir

SPACE = "▁"
#: Spaces and what follows them, up to the next space after a character other than white space.
UNIT = re.compile(r" +(?:[^ ]*[^\S ] +)*[^ ]*(?: +\Z)?")
#: Byte-level models cut texts into words by this pattern before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Units of the documents that make a block, about, and of those whose pairs are counted at a time.
BLOCK_UNITS, COUNTED_UNITS = 1 << 19, 1 << 18
#: Groups with more links than this are counted by id before their pairs are made.
LARGE_GROUP = 64


class Units(dict):
    """Numbers the different units of texts from 0, in order.

    A text with a space before it is cut before the spaces of each word; spaces at the end stay with
    the last.  A unit is kept without its first space.
    """

    def __init__(self):
        super().__init__()
        self.joins: list[bool] = []

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        self.joins.append(not unit or unit[-1].isspace())
        return number

    def of(self, text: str | None) -> np.ndarray:
        """The units of a text."""
        words = text.split(" ") if text else []
        numbers = [self[w] for w in words]
        # Only where white space meets a space does a unit hold more than the text between two spaces.
        if any(map(self.joins.__getitem__, numbers)):
            numbers = [self[u[1:]] for u in UNIT.findall(f" {text}")]
        return np.array(numbers, np.int32)


def expand(starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``starts[k], starts[k] + 1, ...``, ``many[k]`` of them for each k."""
    return np.arange(many.sum()) + np.repeat(starts - np.cumsum(many) + many, many)


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token, from 0; the tokens of both models cover the same bytes and end at these offsets."""
    n = ends_a.size
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    target = np.r_[np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b]
    while True:
        further = target[target]
        if (further == target).all():
            break
        target = further
    last = np.flatnonzero(target[:n] == np.arange(n))
    group = np.searchsorted(last, target)
    return group[:n], group[n:]


@dataclass(frozen=True)
class Aligned:
    """Aligned units: numbers of tokens, groups and links, the groups as text, and the linked pairs of ids.

    Unit k has ``pairs[starts[k]: starts[k + 1]]``, each linked ``times`` times in it.
    """

    fits: np.ndarray
    counts: np.ndarray
    groups: list[str]
    starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns the tokens of a byte-level BPE model (``tokenizers`` JSON) and a SentencePiece BPE model."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(byte_level)
        vocab, merges = model["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"] or any(vocab["".join(m)] != 256 + k for k, m in enumerate(merges)):
            raise ValueError("the first model is not byte-level, or its ids do not follow its merges")
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        # Printable bytes stand for themselves in byte-level entries, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if i < 256 + len(merges)}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = sorted(ranks, key=ranks.get)
        plain = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("pieces that cross from a word to the next are not supported")
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(plain)]
        self.size_b = len(plain)
        self.lengths = [np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b)]
        self.signed = [[f"{i}{sign}" for i in range(max(len(ranks), self.size_b))] for sign in ",|;"]

    def align(self, units: list[str]) -> Aligned:
        """Units, given without their first space, aligned one by one; one whose tokens do not give back its bytes does not fit and has none."""
        a = [self.a.encode_ordinary(f" {u}") for u in units]
        b = self.b.encode(units, num_threads=1)
        join = b"".join
        fits = np.array([join(map(self.bytes_a.__getitem__, x)) == f" {u}".encode() == join(map(self.bytes_b.__getitem__, y)) for u, x, y in zip(units, a, b)], bool)
        for k in np.flatnonzero(~fits):
            a[k] = b[k] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(units)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        if not a.size:
            none = np.zeros(0, np.int64)
            return Aligned(fits, np.zeros((len(units), 4), np.int64), [""] * len(units), np.zeros(len(units) + 1, np.int64), none, none)
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b))]
        group_a, group_b = group_tokens(*ends)
        unit = np.repeat(np.arange(len(units)), n_a)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        unit_of_group = unit[np.cumsum(in_a) - 1]
        n_groups = np.bincount(unit_of_group, minlength=len(units))
        n_links = np.zeros(len(units), np.int64)
        np.add.at(n_links, unit_of_group, in_a * in_b)
        pairs = self.pairs(a, b, in_a, in_b, group_a)
        key, times = merge_counts(unit_of_group[pairs[0]], *pairs[1:])
        return Aligned(fits, np.c_[n_a, n_b, n_groups, n_links], self.write(a, b, group_a, group_b, n_a + n_b),
                       np.searchsorted(key[0], np.arange(len(units) + 1)), key[1], times)

    def pairs(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, group_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, pair, times) of all links, where a pair is ``a * size_b + b``."""
        large = in_a * in_b > LARGE_GROUP
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        many = np.where(large, 0, in_b)[group_a]
        left, right = np.repeat(np.arange(a.size), many), expand(first_b[group_a], many)
        found = [(group_a[left], a[left] * self.size_b + b[right], np.ones(left.size, np.int64))]
        for g in np.flatnonzero(large):
            x, often_x = np.unique(a[first_a[g]: first_a[g] + in_a[g]], return_counts=True)
            y, often_y = np.unique(b[first_b[g]: first_b[g] + in_b[g]], return_counts=True)
            found.append((np.full(x.size * y.size, g), np.add.outer(x * self.size_b, y).ravel(), np.multiply.outer(often_x, often_y).ravel()))
        return tuple(np.concatenate(part) for part in zip(*found))

    def write(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, tokens: np.ndarray) -> list[str]:
        """Groups of each unit as text: ids of A, a bar, ids of B, a semicolon."""
        side = np.r_[2 * group_a, 2 * group_b + 1]
        order = np.argsort(side, kind="stable")
        side = np.r_[side[order], -1]
        sign = np.where(side[1:] == side[:-1], 0, 1 + side[:-1] % 2)
        parts = [self.signed[s][i] for s, i in zip(sign.tolist(), np.r_[a, b][order].tolist())]
        ends = np.cumsum(np.r_[0, np.fromiter(map(len, parts), np.int64, len(parts))])[np.cumsum(np.r_[0, tokens])].tolist()
        text = "".join(parts)
        return [text[x:y] for x, y in zip(ends, ends[1:])]


def merge_counts(owner: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Distinct (owner, pair) in order, and the sum of ``times`` of each."""
    order = np.lexsort((pair, owner))
    owner, pair = owner[order], pair[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (pair[1:] != pair[:-1])])
    return (owner[first], pair[first]), np.add.reduceat(times[order], first)


@lru_cache(maxsize=1)
def aligner_of(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of two models, built once in each Python process."""
    return Aligner(byte_level, pieces)


def read_models(byte_level_path: str, pieces_path: str) -> tuple[str, bytes]:
    """Contents of the two model files; tasks carry them along."""
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        return a.read(), b.read()


def align_texts(docs: DataFrame, models: tuple[str, bytes], text: str = "text", groups: str = "groups") -> DataFrame:
    """``docs`` with the aligned groups of ``text`` in column ``groups``, which replaces one of that name.

    Groups read ``a1,a2|b1;a3|b2,b3``: ids of both models in order.  They are empty for a null or
    empty text, and for one that tokens of either model do not give back byte for byte.
    """

    @F.pandas_udf("string")
    def groups_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            units = Units()
            rows = [units.of(t) for t in texts]
            aligned = aligner_of(*models).align(list(units))
            yield pd.Series(["".join([aligned.groups[u] for u in row.tolist()])[:-1] if aligned.fits[row].all() else "" for row in rows], dtype=object)

    return docs.withColumn(groups, groups_of(F.col(text)))


DOCUMENT = "key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, units binary"
BLOCK = "pairs array<long>, held array<long>, starts binary, links binary, times binary"


def count_in_blocks(models: tuple[str, bytes]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from batches of ``key, text`` to one row for each document and one for each block of them.

    ``held`` counts the block's documents that link a pair.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, keys, rows, units, size = TaskContext.get().partitionId() << 32, [], [], Units(), 0
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                keys.append(key)
                rows.append(units.of(text))
                size += rows[-1].size
                if size >= BLOCK_UNITS:
                    yield from counted(number, keys, rows, list(units))
                    number, keys, rows, units, size = number + 1, [], [], Units(), 0
        if keys:
            yield from counted(number, keys, rows, list(units))

    def counted(number: int, keys: list, rows: list[np.ndarray], units: list[str]) -> Iterator[pd.DataFrame]:
        aligned = aligner_of(*models).align(units)
        rows = [row if aligned.fits[row].all() else row[:0] for row in rows]
        counts = np.array([aligned.counts[row].sum(axis=0) for row in rows])
        digests = [hashlib.sha256("".join([aligned.groups[u] for u in row.tolist()])[:-1].encode()).hexdigest() if row.size else "" for row in rows]
        docs = pd.DataFrame(counts, columns=["n_a", "n_b", "n_groups", "n_links"])
        yield docs.assign(block=number, key=pd.Series(keys, dtype=object), groups_sha256=pd.Series(digests, dtype=object), units=[row.tobytes() for row in rows],
                          pairs=None, held=None, starts=None, links=None, times=None)
        pairs, links = np.unique(aligned.pairs, return_inverse=True)
        held = count_holders(rows, aligned.starts, links, pairs.size)
        yield pd.DataFrame({"block": [number], "pairs": [pairs], "held": [held], "starts": [aligned.starts.astype(np.int32).tobytes()],
                            "links": [links.astype(np.int32).tobytes()], "times": [aligned.times.astype(np.int64).tobytes()]}).reindex(columns=["block", *names]).astype(object)

    names = [c.split()[0] for c in f"{DOCUMENT}, {BLOCK}".split(", ")]
    return lambda batches: (rows[["block", *names]] for rows in blocks(batches))


def count_holders(rows: list[np.ndarray], starts: np.ndarray, links: np.ndarray, n_pairs: int) -> np.ndarray:
    """In how many rows of units each pair is linked."""
    held, begin = np.zeros(n_pairs, np.int64), 0
    ends = np.cumsum([row.size for row in rows])
    while begin < len(rows):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + COUNTED_UNITS, "right")))
        part = rows[begin:end]
        width = starts.size
        own = np.unique(np.repeat(np.arange(len(part)), [row.size for row in part]) * width + np.concatenate(part))
        unit = own % width
        many = starts[unit + 1] - starts[unit]
        single = np.unique(np.repeat(own // width, many) * n_pairs + links[expand(starts[unit], many)])
        held += np.bincount(single % max(1, n_pairs), minlength=n_pairs)
        begin = end
    return held


def score_block(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """``key``, counts, ``n_best`` and ``count_sum`` of a block's documents, from the totals of its pairs."""
    whole = rows["pairs"].notna()
    block, docs = rows[whole].iloc[0], rows[~whole]
    starts, links, times = np.frombuffer(block["starts"], np.int32), np.frombuffer(block["links"], np.int32), np.frombuffer(block["times"], np.int64)
    found = np.zeros((2, len(totals)), np.int64)
    found[:, totals["at"]] = totals["best"], totals["documents"]
    running = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(found[:, links] * times, axis=1)], axis=1)
    of_unit = running[:, starts[1:]] - running[:, starts[:-1]]
    sums = np.array([of_unit[:, np.frombuffer(units, np.int32)].sum(axis=1) for units in docs["units"]])
    docs = docs.astype({"key": object, "groups_sha256": object})
    return docs.assign(n_best=sums[:, 0], count_sum=sums[:, 1])[["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]


def link_counts(docs: DataFrame, models: tuple[str, bytes], key: str = "doc_id") -> DataFrame:
    """How the tokens of each document go together: one row for each row of ``docs``.

    ``n_a`` and ``n_b`` are its tokens, ``n_groups`` and ``n_links`` their groups and links.  Over the
    links, ``count_sum`` adds up how many documents of all link the same two ids, and ``n_best`` counts
    those that no other pair of the same id of A exceeds.  ``groups_sha256`` is the digest of the
    groups as ``align_texts`` writes them.  Texts that are null, empty, or not given back byte for
    byte have zeros and an empty digest.  Null and repeated keys stay.
    """
    spark, size_b = docs.sparkSession, aligner_of(*models).size_b
    path = work_dir(spark, "alignment")
    rows = docs.select(F.col(key).cast("string").alias("key"), "text")
    rows.mapInPandas(count_in_blocks(models), f"block long, {DOCUMENT}, {BLOCK}").write.option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)
    entries = table.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "_p")).select(F.col("block").alias("asked_by"), "at", "_p.pairs", "_p.held")
    totals = entries.groupBy("pairs").agg(F.sum("held").alias("documents")).withColumn("a", F.floor(F.col("pairs") / size_b))
    highest = totals.groupBy("a").agg(F.max("documents").alias("most"))
    judged = totals.join(highest, "a").select("pairs", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    answers = entries.join(judged, "pairs").select("asked_by", "at", "documents", "best")
    scored = table.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInPandas(
        score_block, "key string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return scored.withColumnRenamed("key", key).withColumn(key, F.col(key).cast(docs.schema[key].dataType))
