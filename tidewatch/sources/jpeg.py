"""JPEG photos, decoded by Spark's image source.

That source reads files, so photos held in a table are first written to a folder of the
shared work storage, each distinct content once, under a name made of its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.photo_folder import store_files

_START, _END = b"\xff\xd8\xff", b"\xff\xd9"


def is_jpeg(content: Column) -> Column:
    """Whether bytes begin as a JPEG does."""
    return F.coalesce(F.substring(content, 1, 3) == F.lit(_START), F.lit(False))


def is_whole(content: Column) -> Column:
    """Whether the end mark closes the bytes. The image source fills up photos that were cut short."""
    return F.substring(content, -2, 2) == F.lit(_END)


def pictures(photos: DataFrame) -> DataFrame:
    """(path, height, width, nChannels, data) of the whole JPEG photos among ``photos`` (path, content)."""
    from tidewatch.session import fresh_dir

    spark = photos.sparkSession
    folder = fresh_dir(spark, "jpeg-photos")
    whole = photos.where(is_jpeg(F.col("content")) & is_whole(F.col("content"))).select(
        F.col("path").alias("photo"), "content", F.concat(F.sha2("content", 256), F.lit(".jpg")).alias("path"))
    named = whole.select("photo", "path")
    store_files(whole, f"{folder}/files").write.parquet(f"{folder}/names")
    empty = "path string, height int, width int, nChannels int, data binary"
    if spark.read.parquet(f"{folder}/names").isEmpty():
        return spark.createDataFrame([], empty)
    read = (spark.read.format("image").load(f"{folder}/files").where("image.height > 0")
            .select(F.substring_index("image.origin", "/", -1).alias("path"), "image.height", "image.width", "image.nChannels", "image.data"))
    return named.join(read, "path").select(F.col("photo").alias("path"), "height", "width", "nChannels", "data")
