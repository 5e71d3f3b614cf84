"""Quality rules of documents: measures of the text itself, and lines that many documents share.

Lines are compared without case, digits and the width of white space.  A line that stands in more
than a given number of different documents of one host is boilerplate there; documents that keep
too little once such lines are gone are rejected, and the others can be had without them.  Exact copies of a text count as one document:
finding them is the work of the duplicate operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.texts import words_of

NO_SYMBOL = "[^#*$%&|<>]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: A line in more different documents of a host than this is boilerplate.
MAX_DOCUMENTS = 100
#: A document must keep this many words and this share of them.
MIN_WORDS = 10
MIN_SHARE = 0.2


def word_windows(words):
    """A hash of each 5-word window; none for shorter texts."""
    each = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, each).otherwise(F.array().cast("array<bigint>"))


def _repeats(pairs):
    """Positions, in order, of the windows that have an equal one, from (hash, position) pairs sorted."""
    return F.sort_array(F.filter(F.transform(pairs, lambda p, j: F.when(
        (F.get(pairs, j - 1)["h"] == p["h"]) | (F.get(pairs, j + 1)["h"] == p["h"]), p["i"])), lambda i: i.isNotNull()))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long).

    A null text has no words.  ``n_dup_lines`` counts lines with a word that equal an earlier one.
    Columns of these names, or that start with ``_m_``, are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.withColumns({"_m_words": words_of(F.col("text")), "_m_lines": lines})
    second = first.withColumn("_m_windows", word_windows(F.col("_m_words")))
    # Most texts repeat no window and skip the sorting.
    repeated = F.size("_m_windows") > F.size(F.array_distinct("_m_windows"))
    pairs = F.sort_array(F.transform("_m_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    third = second.withColumn("_m_pairs", F.when(repeated, pairs)).withColumn("_m_at", _repeats(F.col("_m_pairs")))
    # A repeated window covers the words up to the next one, five at most.
    at = F.col("_m_at")
    covered = F.aggregate(F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.get(at, j + 1) - i)), F.lit(0), lambda a, b: a + b)
    return third.withColumns({
        "n_words": F.size("_m_words").cast("long"),
        "word_chars": F.length(F.array_join("_m_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, NO_SYMBOL, "")).cast("long"),
        "n_dup_lines": (F.size("_m_lines") - F.size(F.array_distinct("_m_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_m_words", "_m_lines", "_m_windows", "_m_pairs", "_m_at")


def _line_hash(line):
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITE_SPACE, " ")
    return F.xxhash64(F.trim(plain))


def boilerplate_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Each text's boilerplate lines: ``host, text_hash, boilerplate, shared_lines``, for texts with any.

    ``docs`` holds ``host``, ``text_hash`` (neither null) and ``text``.  ``boilerplate`` counts the
    words of the lines, a line once a text; ``shared_lines`` holds their hashes.
    """
    def facts(line):
        return F.struct(_line_hash(line).alias("line"), F.size(words_of(line)).alias("words"))

    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), facts), lambda x: x["words"] > 0)
    found = docs.select("host", "text_hash", F.inline(F.array_distinct(lines))).distinct()
    shared = found.groupBy("host", "line").count().where(F.col("count") > max_documents).drop("count")
    return found.join(shared, ["host", "line"]).groupBy("host", "text_hash").agg(
        F.sum("words").alias("boilerplate"), F.collect_set("line").alias("shared_lines"))


def judge(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Add the measures of the text, ``boilerplate`` (words in boilerplate lines), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 10 words or with over a fifth of them in repeated 5-word
    windows.  ``kept`` is false for those and for texts that boilerplate lines leave depleted.
    A null host is a host of its own; a null text has no words.  Every row stays, repeated ones
    too.  ``text`` is left out, so that only measures are shuffled; columns of the added names are
    replaced.
    """
    return _judged(docs.withColumn("_m_text", F.lit(None).cast("string")), host, max_documents).drop("_m_text", "_m_shared")


def clean_texts(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that ``judge`` keeps, each ``text`` without the boilerplate lines of its host.

    All columns stay, but for those whose names start with ``_m_``.
    """
    columns = [c for c in docs.columns if not c.startswith("_m_")]
    # The measures' names may be columns of the documents, which stay as they are.
    row = docs.select(F.struct(*columns).alias("_m_row"), F.col(host).alias("_m_source"), "text", F.col("text").alias("_m_text"))
    lines = F.filter(F.split("_m_text", "\n", -1), lambda line: ~F.array_contains("_m_shared", _line_hash(line)))
    text = F.when(F.col("_m_shared").isNull(), F.col("_m_text")).otherwise(F.array_join(lines, "\n"))
    kept = _judged(row, "_m_source", max_documents).where("kept")
    return kept.select(*[text.alias(c) if c == "text" else F.col("_m_row")[c].alias(c) for c in columns])


def _judged(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """The result of ``judge`` with ``_m_shared``, the hashes of a text's boilerplate lines, null without any."""
    keyed = docs.withColumns({"_m_host": F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit("")),
                              "_m_hash": F.xxhash64(F.coalesce("text", F.lit("")))})
    shared = boilerplate_lines(keyed.select(F.col("_m_host").alias("host"), F.col("_m_hash").alias("text_hash"), "text"), max_documents)
    measured = measure(keyed).drop("text", "boilerplate", "base_failed", "kept")
    left = F.col("n_words") - F.col("boilerplate")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = (F.col("boilerplate") > 0) & ((left < MIN_WORDS) | (left < MIN_SHARE * F.col("n_words")))
    return (measured.join(shared.select(F.col("host").alias("_m_host"), F.col("text_hash").alias("_m_hash"), "boilerplate", F.col("shared_lines").alias("_m_shared")),
                          ["_m_host", "_m_hash"], "left")
                    .withColumn("boilerplate", F.coalesce("boilerplate", F.lit(0)).cast("long"))
                    .withColumn("base_failed", failed)
                    .withColumn("kept", ~failed & ~depleted)
                    .drop("_m_host", "_m_hash"))
