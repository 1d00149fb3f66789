"""Mixing documents of several sources so that each source has its share in every stretch of the mix.

The mix is a row of slots, each for a block of a fixed number of words. The van der Corput sequence spreads the slots of every source evenly: slot k belongs to
the source in whose part of the cumulative weights the point lies that has the binary digits of k in reverse. A source's
documents, in random order, form a line that is cut into blocks; the first block goes to the source's first slot and so on. A source
whose target exceeds its size starts its line again. SQL functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = 10_000  # rows that one window holds on average
ALL_EARLIER = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words each source gives to the mix (``target``), from ``source`` and ``source_size``.

    The sources, by code point with NULL last, get the ``weights`` in turn and divide ``share`` times all words by them. No source gives more than
    ``most`` times its words; what is then left goes to the others by weight. ``place`` numbers the sources from 0. The table has
    one row for each source, so its windows stay small.
    """
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    rows = sizes.withColumn("place", number).withColumn("weight", weight).select(
        "*", (most * F.col("source_size")).cast("double").alias("cap"), (F.sum("source_size").over(everything) * F.lit(share)).alias("total"))
    # Sources reach their caps in the order of cap / weight. One is capped if an equal level for it and all later ones would exceed its cap.
    by_level = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    left = F.col("total") - F.coalesce(F.sum("cap").over(by_level.rowsBetween(*ALL_EARLIER)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("capped", F.col("cap") * weight_left <= left * F.col("weight"))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    given = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    target = F.when(F.col("capped"), F.col("cap")).otherwise((F.col("total") - given) * F.col("weight") / open_weight)
    return rows.select("place", "source", "source_size", target.alias("target"))


def _chunk_bits(rows: int) -> int:
    return max(1, (rows // CHUNK).bit_length())


def _lined_up(rows: DataFrame, size: Column, order: Sequence[str]) -> DataFrame:
    """Adds the total ``size`` of the rows before each in its ``place`` (``start``), ordered by ``chunk`` and ``order``, and its number in the chunk (``turn``).

    Windows hold one chunk each, so a large source is spread over many tasks.
    """
    totals = stage_table(rows.groupBy("place", "chunk").agg(F.sum(size).alias("chunk_size")), "mix-chunks")
    earlier = Window.partitionBy("place").orderBy("chunk").rowsBetween(*ALL_EARLIER)
    before = stage_table(totals.select("place", "chunk", F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0)).alias("before")), "mix-starts")
    inside = Window.partitionBy("place", "chunk").orderBy(*order)
    return rows.join(before, ["place", "chunk"]).select(
        *rows.columns, F.row_number().over(inside).alias("turn"),
        (F.col("before") + F.coalesce(F.sum(size).over(inside.rowsBetween(*ALL_EARLIER)), F.lit(0))).alias("start"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of every source: ``place``, ``block`` (the slot's rank among those of its source) and ``slot``.

    Every source gets exactly the slots that its target needs; the last may be filled in part. In any stretch of slots its share differs from its weight by a few slots.
    """
    ends = Window.partitionBy(F.lit(0)).orderBy("place")
    needs = stage_table(targets.select("place", F.ceil(F.round("target") / block_words).alias("blocks")).where("blocks > 0").select(
        "place", "blocks", F.sum("blocks").over(ends).alias("end")), "mix-needs")  # cumulative weights in whole slots
    count = needs.agg(F.max("end")).first()[0] or 0
    digits = max(1, (count - 1).bit_length())
    # A source owns the points from end - blocks to end - 1; they are written out in pieces of one chunk each.
    pieces = needs.select("place", "end", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1, F.lit(CHUNK))).alias("from"))
    points = pieces.repartition(F.col("from")).select(
        "place", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK, "end") - 1)).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), digits, "0")), 2, 10).cast("long")
    slots = points.select("place", slot.alias("slot"))
    chunk = F.shiftright("slot", max(0, digits - _chunk_bits(count)))
    return _lined_up(slots.withColumn("chunk", chunk), F.lit(1), ["slot"]).select("place", F.col("start").alias("block"), "slot")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, block_words: int = 1024) -> DataFrame:
    """The parts of every document in the mix, one row for each block a part lies in.

    Columns: ``id``, ``size`` (words of the whole text; a NULL text has none), ``source_size`` and ``target`` of its source (see :func:`source_targets`), ``row`` (tells
    repeated rows apart), ``slot`` (the place in the mix), ``first`` (words of the document before the part) and ``taken`` (words in it). A document
    that the mix does not take has one row with a NULL slot. Sources are matched to their targets to the word. The order is random but the same in every run.
    """
    draw = F.xxhash64(F.col(id_col), F.col(text_col))
    sized = stage_table(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), draw.alias("draw")), "mix-sizes")
    targets = stage_table(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    placed = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "size", "draw", "place", "source_size", "target", F.shiftrightunsigned("draw", 64 - _chunk_bits(sized.count())).alias("chunk"))
    line = _lined_up(placed, F.col("size"), ["draw", "id", "size"])

    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1)))
    begin = F.col("start") + F.col("round") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.round("target").cast("long"))
    blocks = F.when(end > begin, F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words)))
    parts = line.withColumn("round", rounds).select("*", begin.alias("begin"), end.alias("end"), F.explode(blocks).alias("block"))
    from_, to = F.greatest("begin", F.col("block") * block_words), F.least("end", (F.col("block") + 1) * block_words)
    key = ["place", "chunk", "turn"]
    taken = parts.select(*key, "block", (from_ - F.col("begin")).alias("first"), (to - from_).alias("taken")).join(
        slot_schedule(targets, block_words), ["place", "block"])
    return line.join(taken, key, "left").select(
        "id", "size", "source_size", "target", F.struct(*key).alias("row"), "slot", "first", F.coalesce("taken", F.lit(0)).alias("taken"))
