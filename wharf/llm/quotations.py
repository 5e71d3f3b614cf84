"""Conversations from messages that quote each other.

Lines that begin with ``>`` are quotations, one level for each sign.  A message's own lines, and
each run of quoted lines of one level, are normalised and hashed, whole and by paragraph and line.  A
reply's parent is the earlier message of its mailbox whose own text it quotes at the first level; if the
reply quotes several, the latest.  Without a whole text, the longest paragraph or line that is known
decides, and without any at the first level, the next deeper one.  Following parents, two steps at once each round, gives every message its conversation and
its place in the order of replies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.session import checkpoint_root

MARKS = r"^(?:[\x20\t]?>)+"


def _lines(text: Column) -> Column:
    """Each line with its quote level and its text without the marks and one space after them."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(line, MARKS + r"\x20?", "").alias("text"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), parse)


def _level(lines: Column, level: int) -> Column:
    return F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used; functions over arrays need this."""
    return F.transform(F.array(value), use)[0]


def _digest(text: Column) -> Column:
    """Hash of a passage without case and the width of white space; null for a blank one."""
    return _with(F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " ")), lambda plain: F.when(plain != "", F.xxhash64(plain)))


def _passages(lines: Column, level: Column) -> Column:
    """The runs of lines quoted at a level; deeper quotations inside a run do not break it."""
    marked = F.transform(lines, lambda line: F.when(line["level"] < level, "\0").when(line["level"] == level, line["text"]))
    return F.split(F.array_join(marked, "\n"), "\0")


def _pieces(text: Column) -> Column:
    """``hash, whole, length`` of a passage, of its paragraphs and of its lines; none for blank ones."""
    def piece(part: Column, whole: bool) -> Column:
        # Parts have hashes of their own, so that a line never stands in for a whole text.
        digest = _digest(part) if whole else _with(_digest(part), lambda d: F.when(d.isNotNull(), F.xxhash64(d, F.lit("part"))))
        return F.struct(digest.alias("hash"),
                        F.lit(whole).alias("whole"), F.lit(0).alias("length") if whole else F.length(F.trim(part)).alias("length"))

    parts = F.array_distinct(F.concat(F.split(text, r"\n[\x20\x09-\x0D]*\n", -1), F.split(text, "\n", -1)))
    return F.filter(F.concat(F.array(piece(text, True)), F.transform(parts, lambda p: piece(p, False))), lambda p: p["hash"].isNotNull())


def _quoted(lines: Column) -> Column:
    """The pieces of all quoted passages, each with its ``rank``: near levels, whole texts and long parts first."""
    levels = F.filter(F.array_distinct(F.transform(lines, lambda line: line["level"])), lambda level: level > 0)
    return F.array_distinct(F.flatten(F.transform(levels, lambda level: F.flatten(F.transform(_passages(lines, level), lambda passage: F.transform(
        _pieces(passage), lambda p: F.struct(p["hash"].alias("hash"), F.struct(
            (-level).alias("near"), p["whole"].alias("whole"), p["length"].alias("length")).alias("rank"))))))))


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message: ``mailbox, sent, id, parent, conversation, depth, own_text``.

    ``messages`` holds ``mailbox``, ``sent`` (a number that orders a mailbox), ``id`` (unique, not
    null) and ``text``.  ``own_text`` is the text without quotations, ``conversation`` the id of
    the first message, ``depth`` the number of replies from there; a conversation reads in the
    order of (depth, sent, id).  A message that quotes nothing known begins a conversation, as does
    one with a null mailbox or time.  Of equal originals the latest before the reply is taken.
    """
    checkpoint_root(messages.sparkSession)
    lines = F.col("_lines")
    hashes = F.array_distinct(F.transform(_pieces(F.col("own_text")), lambda p: p["hash"]))
    # Three branches use the parsed lines, so they are stored.
    parsed = (messages.select("mailbox", "sent", "id", _lines(F.col("text")).alias("_lines"))
                      .select("mailbox", "sent", "id", F.array_join(_level(lines, 0), "\n").alias("own_text"), _quoted(lines).alias("quoted"))
                      .withColumn("hashes", hashes).checkpoint())
    originals = parsed.select("mailbox", F.explode("hashes").alias("hash"), F.col("sent").alias("_sent"), F.col("id").alias("_id"))
    asked = parsed.select("mailbox", "sent", "id", F.inline("quoted"))
    parents = latest_before(asked, originals)
    linked = parsed.drop("quoted", "hashes").join(parents, "id", "left").checkpoint()
    # Only messages that have not reached the first message yet take part in a round.
    paths = linked.select("id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("long").alias("depth"),
                          F.col("parent").isNull().alias("done"))
    while not paths.where("not done").isEmpty():
        above = paths.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        moved = paths.where("not done").join(above, "up").select("id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_done").alias("done"))
        paths = paths.where("done").union(moved).checkpoint()
    return linked.join(paths, "id").select("mailbox", "sent", "id", "parent", F.col("up").alias("conversation"), "depth", "own_text")


def latest_before(asked: DataFrame, originals: DataFrame) -> DataFrame:
    """``id, parent``: for each reply the latest original with its best ranked known hash that was sent before it.

    Replies and originals of one hash meet in time slices, so many equal messages neither form
    pairs nor one large group: inside a slice a running maximum finds the latest original, and one
    row per slice carries it on.
    """
    from pyspark.sql import Window

    none = F.lit(None)
    kind = "struct<sent:{0},id:{1}>".format(originals.schema["_sent"].dataType.simpleString(), originals.schema["_id"].dataType.simpleString())
    events = (asked.select("mailbox", "hash", "sent", "id", "rank", none.cast(kind).alias("origin"))
                   .union(originals.select("mailbox", "hash", "_sent", none.cast(originals.schema["_id"].dataType), none.cast(asked.schema["rank"].dataType), F.struct(F.col("_sent").alias("sent"), F.col("_id").alias("id")).cast(kind)))
                   .where("mailbox is not null and hash is not null and sent is not null")
                   .withColumn("slice", F.floor(F.col("sent") / 1024)))
    keys = ["mailbox", "hash"]
    within = Window.partitionBy(*keys, "slice").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy(*keys, "slice").agg(F.max("origin").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "slice", F.max("last").over(earlier).alias("carried"))
    found = events.withColumn("latest", F.max("origin").over(within)).where("id is not null").join(carried, [*keys, "slice"])
    return (found.select("id", "rank", F.coalesce("latest", "carried").alias("origin")).where("origin is not null")
                 .groupBy("id").agg(F.max(F.struct("rank", "origin")).alias("best")).select("id", F.col("best.origin.id").alias("parent")))
