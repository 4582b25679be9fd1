"""Mixing sources into one training sequence by weight schedules.

A schedule says how much a source weighs as training goes on. Its integral is the
source's share of all words. A document's place within its source tells how many words the source has given before
it; turning the integral round gives the moment in training when that many are due.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.quality_rules import WORD, let
from tidewatch.llm.staging import documents, filled, staged

#: About as many documents of all sources are put in order by one task.
BLOCK_ROWS = 10_000

#: How often a document may be used.
MOST_REPEATS = 3

SCHEDULE = "array<struct<at:double,weight:double>>"


def _pieces(schedule: Column) -> Column:
    """The stretches between the points of a schedule that hold any weight, each with the weight ``before`` it."""
    points = F.array_sort(schedule)
    stretches = F.transform(F.slice(points, 2, F.greatest(F.size(points) - 1, F.lit(0))), lambda end, i: let(
        F.get(points, i), lambda start: F.struct(
            start["at"].alias("at"), (end["at"] - start["at"]).alias("length"), start["weight"].alias("first"),
            end["weight"].alias("last"), ((start["weight"] + end["weight"]) / 2 * (end["at"] - start["at"])).alias("area"))))
    return let(F.filter(stretches, lambda s: s["area"] > 0), lambda kept: F.transform(kept, lambda s, i: s.withField(
        "before", F.aggregate(F.slice(kept, F.lit(1), i), F.lit(0.0), lambda a, b: a + b["area"]))))


def _moment(pieces: Column, share: Column) -> Column:
    """When a source has given ``share`` (0 to 1) of its words."""
    def within(piece: Column, weight: Column) -> Column:
        slope = (piece["last"] - piece["first"]) / piece["length"]
        root = F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * weight, F.lit(0.0)))
        return piece["at"] + F.least(piece["length"], F.coalesce(F.try_divide(2 * weight, piece["first"] + root), F.lit(0.0)))

    last = F.element_at(pieces, -1)
    return let(share * (last["before"] + last["area"]), lambda weight: let(
        F.element_at(F.filter(pieces, lambda p: p["before"] <= weight), -1),
        lambda piece: within(piece, weight - piece["before"])))


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source_size, weight) with the words that the mix should take of each, ``target``.

    All targets together are as many words as all sources hold. They follow the weights, but none is more than
    ``most_repeats`` times its source; what that leaves over goes to the others by weight, until no source is above.
    """
    limit = most_repeats * F.col("source_size")
    words, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (words or 0) / (weights or 1), 0
    while True:
        # A source is full if its share at this level passes its limit. Levels only rise, so it stays full.
        is_full = limit <= level * F.col("weight")
        now, taken, open_weight = sources.agg(
            F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if now == full or not open_weight:
            return sources.withColumn("target", F.least(limit.cast("double"), level * F.col("weight")))
        level, full = (words - taken) / open_weight, now


def mixed(docs: DataFrame, schedules: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Say when in training each row of ``docs`` (doc_id, source, size) is due, in the order of training.

    ``schedules`` has one row per source: source and ``schedule``, an array of points (at, weight) with
    ``at`` from 0, the start of training, to 1, its end. Between points the weight changes evenly.
    Documents of a source come in an order fixed by checksum, again from the start once all are used, and the
    last one taken is cut where the target is reached. So each source gives its target to the word.

    Returns doc_id, source, size, source_size, target, taken (words, repeats counted) and ``uses``, an array of
    (at, words) with each moment of use. Rows are sorted by their first use, unused ones last. Null is a source
    like any other; a null size counts as 0, and documents without words are never used. Rows that repeat are placed
    one by one. A source without a schedule, or with one of no weight, isn't used. No rows give no rows.
    """
    rows = staged(docs.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.xxhash64("doc_id", "size").alias("draw")),
        "mix-sizes")
    # The draw's place among all 64-bit numbers deals the rows of every source into blocks, in order.
    blocks = max(1, rows.count() // BLOCK_ROWS)
    block = F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * blocks)
    totals = staged(rows.groupBy("source", block.alias("block")).agg(F.sum("size").alias("block_size")), "mix-blocks")

    weight = F.aggregate("pieces", F.lit(0.0), lambda a, p: a + p["area"])
    known = schedules.select(F.col("source").alias("name"), _pieces(F.col("schedule").cast(SCHEDULE)).alias("pieces"))
    sizes = totals.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    sources = staged(sizes.join(known, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
                     .withColumn("weight", F.coalesce(weight, F.lit(0.0))), "mix-sources")
    targets = source_targets(sources, most_repeats)

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("name"), F.col("block").alias("of_block"),
                           F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("block_start"))
    plan = starts.join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("source")
    before = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("block", block).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("of_block"))))

    whole = F.round("target").cast("bigint")

    def use(turn: Column) -> Column:
        begin = turn * F.col("source_size") + F.col("block_start") + F.col("before")
        words = F.greatest(F.lit(0).cast("bigint"), F.least(F.col("size"), whole - begin))
        return F.struct(F.when(words > 0, _moment(F.col("pieces"), (begin + words / 2) / whole)).alias("at"), words.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), use), lambda u: u["words"] > 0)
    return (placed.withColumn("uses", uses)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("bigint"), lambda a, u: a + u["words"]).alias("taken"), "uses")
            .orderBy(F.asc_nulls_last(F.get("uses", F.lit(0))["at"]), "doc_id"))


def training_sequence(mix: DataFrame) -> DataFrame:
    """(at, doc_id, words): every use of every document of a mix, in the order of training."""
    return (mix.select("doc_id", F.explode("uses").alias("use")).select("use.at", "doc_id", "use.words")
            .orderBy("at", "doc_id"))


def alternating_schedules(names: DataFrame) -> DataFrame:
    """Schedules for the sources in ``source``: by code point, null last, they weigh 5, 2 and 1 in turn.

    Heavy sources start at one and a half times their weight and fall to half of it; the lightest rise
    in the same way, so that training ends on them.
    """
    order = F.asc_nulls_last("source")
    ranged = staged(names.select("source").distinct().repartitionByRange(order).sortWithinPartitions(order).select(
        "source", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "mix-names")
    # Numbers within a part follow the order; the few parts are numbered by what stands before them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    turn = F.pmod(F.col("offset") + F.col("row") - F.col("first"), F.lit(3)).cast("int")

    def points(weight: int, start: float, end: float) -> Column:
        return F.array(*(F.struct(F.lit(at).alias("at"), F.lit(w * weight).alias("weight")) for at, w in ((0.0, start), (1.0, end))))

    return ranged.join(parts, "part").select("source", F.get(F.array(
        points(5, 1.5, 0.5), points(2, 1.0, 1.0), points(1, 0.5, 1.5)), turn).alias("schedule"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents, counted in words, with the sources' weights in turn 5, 2 and 1."""
    docs = staged(documents(spark, tables_dir).select(
        "doc_id", "source", F.regexp_count(filled("text"), F.lit(WORD)).alias("size")), "document-sizes")
    return mixed(docs, alternating_schedules(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "uses")
