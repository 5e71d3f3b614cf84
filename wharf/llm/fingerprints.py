"""SimHash fingerprints of texts, and the search for all fingerprints within a Hamming radius.

Every pair of neighbouring words is a term.  The bits of its hash vote for or against the bits of
the fingerprint, with the length of the pair as weight, since long words are rarer.  Two 32-bit
counters share each sum, so 32 sums hold the votes on 64 bits, and Spark adds them up before the
shuffle.

For the search the 64 bits fall into blocks.  Fingerprints that differ in up to ``radius`` bits
agree in all but ``radius`` blocks at least, so one table for each choice of agreeing blocks finds
every pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.texts import words_of

BITS = 64
#: Blocks beyond the radius; more of them make each table more selective.
AGREEING_BLOCKS = 3
LANES = (1 << 32) | 1


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of each row; ``keys`` must tell rows apart and not be null.

    Equal texts have equal fingerprints; a null text and one without words have 0.
    """
    words = F.col("_words")
    terms = F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1)).alias("hash"),
        F.least(F.length(w) + F.coalesce(F.length(F.get(words, i + 1)), F.lit(0)), F.lit(255)).cast("long").alias("weight")))
    exploded = rows.select(*keys, words_of(F.col(text)).alias("_words")).select(*keys, F.inline_outer(terms))
    sums = exploded.groupBy(*keys).agg(F.sum("weight").alias("_all"), *[
        F.sum(F.shiftrightunsigned("hash", j).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"_{j}") for j in range(BITS // 2)])
    fingerprint = F.lit(0).cast("long")
    for j in range(BITS // 2):
        low, high = F.col(f"_{j}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"_{j}", 32)
        for votes, bit in ((low, j), (high, j + 32)):
            one = (1 << bit) - (1 << 64 if bit == 63 else 0)
            fingerprint = fingerprint.bitwiseOR(F.when(2 * votes > F.col("_all"), F.lit(one).cast("long")).otherwise(F.lit(0).cast("long")))
    return sums.select(*keys, fingerprint.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _masks(radius: int) -> list[int]:
    """For each choice of agreeing blocks, the bits of those blocks."""
    count = radius + AGREEING_BLOCKS
    edges = [BITS * k // count for k in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def find_near(queries: DataFrame, stored: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``query, fingerprint`` within ``radius`` bits, each once; equal ones are at distance 0.

    Both sides hold a ``fingerprint``; repeated ones are searched once.
    """
    masks = _masks(radius)
    tables = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "part")
    ask = queries.select("fingerprint").distinct().select(F.col("fingerprint").alias("query"), tables)
    held = stored.select("fingerprint").distinct().select("fingerprint", tables)
    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_position(F.array(*[differ.bitwiseAND(F.lit(m)) == 0 for m in masks]), True) - 1
    near = ask.join(held, (ask["table"] == held["table"]) & (ask["part"] == held["part"])
                    & (F.bit_count(differ) <= radius) & (first == ask["table"]))
    return near.select("query", "fingerprint")
