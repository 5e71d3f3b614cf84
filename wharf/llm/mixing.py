"""Mixing sources to target weights with a low-discrepancy schedule of token blocks.

Each source's documents are shuffled by hash and laid end to end; the resulting run of tokens is
cut into equal blocks.  The schedule is a sequence of slots, each of which takes one block.  Slot
``i`` belongs to the source whose share of the cumulative weights holds the van der Corput point
of ``i``, so every stretch of the schedule is close to the target mix.  For a power of two of
slots the points are the bit reversals of the slot numbers, and a reversal undoes itself:  every
source reads its own slots, ranked, straight from its share, without a search or a sort.

A source's slots go through its blocks in turn, again from the start when all are used, and the
last slot takes only what is left of the target.  A source therefore gives exactly its target,
rounded down, and no token is taken more often than the cap allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.session import checkpoint_root

#: Tokens of a block; a source with fewer tokens is one block.
BLOCK_TOKENS = 4096
#: No source gives more than this many times its own tokens.
MAX_REPEATS = 3
#: Shares of the hash range by which long sources are laid out in parallel.
CHUNKS = 4096
#: Slots that one row unfolds into.
SLOT_RUN = 1 << 14


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Add ``weight``: the given weights in turn to the sources by code point, null last."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))


def set_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: tokens by ``weight`` of all ``source_size``, at most ``max_repeats`` times a source's own.

    What a capped source cannot give is shared among the others by weight, until none is above
    its cap.  In order of cap by weight the capped sources come first, so running sums find the
    level at which the rest share.  These windows see one row per source.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sources.withColumn("_level", level)
                   .withColumn("target", F.least(cap, F.col("weight") * F.max("_level").over(whole)))
                   .drop("_level"))


def _reverse_bits(number, bits: int):
    """The number whose ``bits`` binary digits stand in reverse."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def schedule(targets: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The slots of the mix: ``slot, source, block, block_size, tokens``.

    Slots in ascending order are the order of training; ``tokens`` is what the slot takes from
    the start of its block, the whole block but for a source's last slot.
    """
    blocks = F.greatest(F.ceil(F.col("source_size") / block_tokens), F.lit(1))
    wanted = F.floor("target")
    plan = (targets.withColumn("_blocks", blocks)
                   .withColumn("block_size", F.greatest(F.ceil(F.col("source_size") / F.col("_blocks")), F.lit(1)))
                   .withColumn("_blocks", F.greatest(F.ceil(F.col("source_size") / F.col("block_size")), F.lit(1)))
                   .withColumn("_full", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0))
                   .withColumn("_rest", wanted - F.col("_full") * F.col("source_size"))
                   .withColumn("_slots", F.col("_full") * F.col("_blocks") + F.ceil(F.col("_rest") / F.col("block_size"))))
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("_start", F.coalesce(F.sum("_slots").over(order), F.lit(0)))
    total = plan.agg(F.sum("_slots")).first()[0] or 0
    bits = max(1, int(total - 1).bit_length()) if total else 1
    runs = plan.where("_slots > 0").withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / SLOT_RUN))))
    first = F.col("_run") * SLOT_RUN
    ranked = runs.withColumn("_rank", F.explode(F.sequence(first, F.least(first + SLOT_RUN, F.col("_slots")) - 1)))
    block = F.pmod("_rank", "_blocks")
    left = F.when(F.floor(F.col("_rank") / F.col("_blocks")) < F.col("_full"), F.col("source_size")).otherwise(F.col("_rest"))
    return ranked.select(_reverse_bits(F.col("_start") + F.col("_rank"), bits).alias("slot"), "source", block.alias("block"),
                         "block_size", F.least(F.col("block_size"), left - block * F.col("block_size")).alias("tokens"))


def mix(rows: DataFrame, weigh=weigh_in_turn, block_tokens: int = BLOCK_TOKENS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes of each document.

    ``rows`` holds ``source`` (null is a source of its own), ``size`` in tokens and ``order``, a
    hash that shuffles a source's documents; further columns stay.  The result adds
    ``source_size``, ``target``, ``taken`` (tokens, repeats counted), ``copies``, how often the
    slots take the document's first token, and ``slots``, the slots that do so, ascending.  Copies
    in the order of their slots, and within one by ``at``, the place of the document's first token
    in its source, are the mix in the order of training.  An empty document gets 0 for both and no
    slots; an empty table gives no rows.  Repeated rows are documents of their own.  Columns of the added names, and
    those that start with ``_mix``, are replaced.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.drop("source_size", "target", "taken", "copies", "slots", "at")
    # One narrow row per document: the texts behind the sizes are read once.
    rows = rows.withColumn("_mix_chunk", F.pmod("order", F.lit(CHUNKS))).withColumn("_mix_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()
    chunks = rows.groupBy("_mix_source", "_mix_chunk").agg(F.first("source").alias("source"), F.sum("size").alias("_mix_tokens"))
    sources = chunks.groupBy("_mix_source").agg(F.first("source").alias("source"), F.sum("_mix_tokens").alias("source_size"))
    targets = set_targets(weigh(sources), max_repeats).checkpoint()
    slots = schedule(targets, block_tokens)
    takes = (slots.groupBy(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_mix_source"), F.col("block").alias("_mix_block"))
                  .agg(F.max("block_size").alias("_mix_width"), F.sort_array(F.collect_list(F.struct("slot", "tokens"))).alias("_mix_takes")))
    widths = slots.groupBy(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_mix_source")).agg(F.max("block_size").alias("_mix_width"))
    earlier = Window.partitionBy("_mix_source").orderBy("_mix_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (chunks.drop("source").withColumn("_mix_offset", F.coalesce(F.sum("_mix_tokens").over(earlier), F.lit(0)))
                     .join(targets.select("_mix_source", "source_size", "target"), "_mix_source")
                     .join(widths, "_mix_source", "left").drop("_mix_tokens"))
    own = Window.partitionBy("_mix_source", "_mix_chunk").orderBy("order", "size")
    placed = (rows.withColumn("_mix_row", F.row_number().over(own))
                  .withColumn("_mix_at", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
                  .join(offsets, ["_mix_source", "_mix_chunk"])
                  .withColumn("_mix_at", F.col("_mix_at") + F.col("_mix_offset")))
    width, at, end = F.coalesce("_mix_width", F.lit(1)), F.col("_mix_at"), F.col("_mix_at") + F.col("size")
    touched = F.sequence(F.floor(at / width), F.floor(F.greatest(end - 1, at) / width))
    parts = placed.withColumn("_mix_block", F.explode(touched)).join(takes.drop("_mix_width"), ["_mix_source", "_mix_block"], "left")
    begin = F.greatest(at - F.col("_mix_block") * width, F.lit(0))
    stop = F.least(end - F.col("_mix_block") * width, width)
    taken = F.aggregate("_mix_takes", F.lit(0).cast("long"), lambda sum_, t: sum_ + F.greatest(F.least(t["tokens"], stop) - begin, F.lit(0)))
    starts = F.when((F.col("size") > 0) & (at >= F.col("_mix_block") * width), F.transform(F.filter("_mix_takes", lambda t: t["tokens"] > begin), lambda t: t["slot"]))
    kept = [c for c in rows.columns if not c.startswith("_mix")]
    parts = parts.withColumns({"_mix_taken": taken, "_mix_slots": starts})
    return (parts.groupBy("_mix_source", "_mix_chunk", "_mix_row")
                 .agg(*[F.first(c).alias(c) for c in [*kept, "source_size", "target"]],
                      F.coalesce(F.sum("_mix_taken"), F.lit(0)).cast("long").alias("taken"),
                      F.coalesce(F.max("_mix_slots"), F.array().cast("array<bigint>")).alias("slots"), F.first("_mix_at").alias("at"))
                 .withColumn("copies", F.size("slots"))
                 .drop("_mix_source", "_mix_chunk", "_mix_row"))


def mixed_documents(docs: DataFrame, size, key: str = "doc_id", weigh=weigh_in_turn) -> DataFrame:
    """``docs`` as often as the mix takes each, in the order of the schedule's slots.

    Rows repeat, and documents that no slot reaches are left out.  The result is sorted over ranges
    of slots, so files written from it keep the order.  ``size`` is the column expression of a
    document's tokens.  Equal rows are told apart by number.  All columns stay, but for those whose
    names start with ``_mix``.
    """
    docs = docs.select(*[c for c in docs.columns if not c.startswith("_mix")])
    keyed = docs.withColumn("_mix_order", F.xxhash64(key, "text"))
    taken = mix(keyed.select("source", F.col("_mix_order").alias("order"), size.alias("size")), weigh)
    number = Window.partitionBy("_mix_order").orderBy(F.lit(1))
    copies = (taken.where("copies > 0").select(F.col("order").alias("_mix_order"), F.col("slots").alias("_mix_slots"), F.col("at").alias("_mix_at"))
                   .withColumn("_mix_row", F.row_number().over(number)))
    return (keyed.withColumn("_mix_row", F.row_number().over(number)).join(copies, ["_mix_order", "_mix_row"])
                 .withColumn("_mix_slot", F.explode("_mix_slots")).orderBy("_mix_slot", "_mix_at").select(*docs.columns))
