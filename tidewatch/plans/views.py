"""Whether cameras still see something: brightness and contrast of their photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timeparse import utc_date
from tidewatch.operators.images import photo_views
from tidewatch.sources.tables import Tables


def camera_view_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean brightness and contrast of each camera's photos per day, and its darkest photo.

    A covered lens gives dark photos without contrast, an empty sea bright ones. A photo counts once for
    each camera that names it, under the day on which it was stored.
    """
    tables = Tables(spark, tables_dir)
    named = (tables.camera_events.where(F.col("camera_id") != "")
             .select("camera_id", F.col("source_file").alias("path")).distinct())
    stored = tables.image_files.select("path", utc_date(F.col("modified")).alias("day"))
    photos = photo_views(tables.image_files).join(stored, "path")
    return named.join(photos, "path").groupBy("camera_id", "day").agg(
        F.count(F.lit(1)).alias("photos"), F.avg("brightness").alias("brightness"),
        F.avg("contrast").alias("contrast"), F.min("brightness").alias("darkest"))
