"""Secrets in texts: known shapes, and strings that look drawn at random.

Three patterns find assigned passwords, access keys and long hexadecimal strings.  Other long
tokens face a battery of tests.  The hypothesis to reject is that a token is ordinary writing:
such tokens repeat symbols more often than a uniform alphabet (chi-squared counts), keep to one
kind of character for longer (runs), and have neighbours of like code (serial correlation).  The
token's characters suggest its encoding, which sets what the tests expect: letters of one case are
told apart by how often vowels and consonants change, digits by low and high ones, other encodings by
letters, capitals, digits and signs.  Each test gives a normal score.  The scores add up to one, and a Benjamini-Hochberg threshold over all tokens of the corpus, set for each class of
lengths by itself, bounds the share of false finds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.text import fence

#: Kind, pattern, and the group that must have at least so many characters.  Kinds rank in this order.
SHAPES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Writing repeats a symbol at least this often, or twice as often as a uniform alphabet of another size than the letters.
REPEAT_RATE = 0.065
LETTERS, CAPITALS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KINDS = (LETTERS + CAPITALS + "0123456789+/_=-", "a" * 26 + "A" * 26 + "0" * 10 + "+" * 5)
#: Of each encoding: pattern, size of its alphabet, its characters and their kinds, how often the kind changes in
#: writing, whether random strings change more (1) or less (-1) often, and how much neighbouring codes correlate in
#: writing at least (None: no more than in random strings).
ENCODINGS = (
    ("^[0-9]+$", 10, ("0123456789", "0000055555"), 0.35, 1, 0.15),
    ("^([0-9a-f]+|[0-9A-F]+)$", 16, _KINDS, 0.15, 1, 0.3),
    ("^([a-z]+|[A-Z]+)$", 26, (LETTERS + CAPITALS, "".join("a" if c in "aeiouyAEIOUY" else "b" for c in LETTERS + CAPITALS)), 0.6, -1, None),
    ("^[A-Z2-7]+=*$", 32, _KINDS, 0.1, 1, 0.2),
    (".", 64, _KINDS, 0.15, 1, 0.3),
)
LENGTH_CLASSES = (20, 32, 64)
FALSE_SHARE = 0.001
#: Width of the bins that scores are counted in.
BIN = 0.05
#: Matches of a text whose places are added up together.
BLOCK = 128
MASK = "[secret]"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern in code points: the text between matches gives their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # After the last match a text goes on without another.
    found = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), parts.alias("part")), lambda p: p["match"].isNotNull())
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,length:int,token:string>>")
    rank = [s[0] for s in SHAPES].index(kind) if kind != RANDOM else len(SHAPES)

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.length(piece["part"]).alias("length"), (piece["match"] if kind == RANDOM else F.lit("")).alias("token"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        return _with(F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), add),
                     lambda last: F.struct(last["at"].alias("at"), F.concat(done["blocks"], F.array(last["spans"])).alias("blocks")))

    # Adding to an array copies it, so spans are gathered block by block.
    blocks = _with(found, lambda pieces: F.transform(F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int")), lambda k: F.slice(pieces, k * BLOCK + 1, BLOCK)))
    spans = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")), add_block, lambda done: F.flatten(done["blocks"]))
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["length"] >= least)).otherwise(none)


def _randomness(token: Column, size: int, kinds: tuple[str, str], rate: float, sign: int, correlation: float | None) -> Column:
    n = F.length(token).cast("double")
    signs = F.regexp_extract_all(token, F.lit("."), F.lit(0))
    equal = F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda a, s: a + F.pow(n - F.length(F.replace(token, s, F.lit(""))), F.lit(2))) - n
    repeats = REPEAT_RATE if size == len(LETTERS) else max(REPEAT_RATE, 2 / size)
    uniform = (n * (n - 1) * repeats - equal) / F.sqrt(2 * n * (n - 1) * repeats * (1 - repeats))
    changes = F.length(F.regexp_replace(F.translate(token, *kinds), r"(.)\1*", "x")) - 1
    runs = sign * (changes - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate))
    if correlation is None:
        return (uniform + runs) / math.sqrt(2)

    def serial(codes: Column) -> Column:
        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        return _with(_with(mean, lambda m: F.transform(codes, lambda c: c - m)), lambda off: _with(F.aggregate(off, F.lit(0.0), lambda a, x: a + x * x), lambda spread: (
            correlation - F.when(spread > 0, F.aggregate(F.zip_with(off, F.slice(off, 2, F.size(off)), lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda a, x: a + x) / spread)
            .otherwise(1.0)) * F.sqrt(n)))

    return (uniform + runs + _with(F.transform(signs, lambda s: F.ascii(s).cast("double")), serial)) / math.sqrt(3)


def randomness(token: Column) -> Column:
    """How many standard deviations a token is from ordinary writing towards a random string of its encoding."""
    score = F.lit(None).cast("double")
    for pattern, *expected in reversed(ENCODINGS):
        score = F.when(token.rlike(pattern), _randomness(token, *expected)).otherwise(score)
    return score


def _length_class(length: Column) -> Column:
    return sum((F.when(length >= least, 1).otherwise(0) for least in LENGTH_CLASSES[1:]), F.lit(0))


def _tokens(text: Column) -> Column:
    return F.transform(_spans(text, RANDOM, TOKEN, 0, LENGTH_CLASSES[0]), lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"),
        _length_class(s["length"]).alias("class"), randomness(s["token"]).alias("score")))


def score_thresholds(docs: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """For each class of lengths, the least score whose tokens hold at most ``false_share`` of writing.

    The corpus arrives as counts per bin of scores, so the driver sees a few hundred rows.  The
    chance of a score z is taken as its upper bound exp(-z*z/2)/2.
    """
    tokens = docs.select(F.explode(_tokens(F.coalesce("text", F.lit("")))).alias("t"))
    bins = tokens.groupBy("t.class", F.floor(F.least(F.greatest("t.score", F.lit(0.0)), F.lit(20.0)) / BIN).alias("bin")).count().collect()
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for row in bins:
        counts[row["class"]][row["bin"]] = row["count"]
    thresholds = []
    for k in range(len(LENGTH_CLASSES)):
        total, above, least = sum(counts[k].values()), 0, math.inf
        for b in sorted(counts[k], reverse=True):
            above += counts[k][b]
            if b and total * 0.5 * math.exp(-((b * BIN) ** 2) / 2) <= false_share * above:
                least = b * BIN
        thresholds.append(least)
    return thresholds


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Add ``secrets``: spans (start, rank, kind, end) by start and kind, ends exclusive, in code points.

    Spans of the known shapes always stay; random tokens are added where they overlap none of
    them.  A null or empty text has no spans.  All rows and columns stay; ``secrets`` is replaced.
    """
    least = F.array(*[F.lit(float(t)) for t in score_thresholds(docs, false_share)])
    text = F.coalesce("text", F.lit(""))
    shapes = F.concat(*[F.transform(_spans(text, *shape), lambda s: s.dropFields("length", "token")) for shape in SHAPES])
    staged = fence(docs.drop("secrets"), secrets=F.struct(shapes.alias("known"), _tokens(text).alias("tokens")))
    added = F.filter("secrets.tokens", lambda t: (t["score"] >= F.get(least, t["class"])) & ~F.exists(
        "secrets.known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    every = F.concat("secrets.known", F.transform(added, lambda t: t.dropFields("class", "score")))
    return staged.withColumn("secrets", F.sort_array(every))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with each span of ``secrets`` in ``text`` replaced by ``mask``; overlapping spans become one."""
    def add(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), new.alias("text"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                         lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))


def list_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
