"""What a new label file would change, before it goes live."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.detection import DEFAULT_WATCHLIST, Detection, route_column
from tidewatch.sources.tables import Tables


def label_file_rollout(spark: SparkSession, tables_dir: str, current: str = "labels-main.txt",
                       proposed: str = "labels-alt.txt", watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """How many messages and images would change their label or route with the names in ``proposed``.

    Images are judged with both files first, and only those judged differently meet the messages,
    which are counted by image beforehand.
    """
    tables = Tables(spark, tables_dir)

    def judged(label_file: str, suffix: str) -> DataFrame:
        route = F.when(F.col("reason").isNotNull(), F.lit("reject")).otherwise(route_column(F.col("label"), watchlist))
        return Detection(tables, watchlist, label_file).verdicts().select(
            "source_file", F.col("label").alias(f"label_{suffix}"), route.alias(f"route_{suffix}"))

    same = F.col("label_old").eqNullSafe(F.col("label_new")) & (F.col("route_old") == F.col("route_new"))
    changed = judged(current, "old").join(judged(proposed, "new"), "source_file").where(~same)
    named = tables.camera_events.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    return (changed.join(named, "source_file").groupBy("label_old", "route_old", "label_new", "route_new")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("images")))
