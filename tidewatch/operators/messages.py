"""Shaping routed events into outgoing messages.

Alerts become photo messages for the chat connector; tracked sightings become
flat documents for the search index; every classified event gets an audit
line. All of it is built-in string and struct expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import or_empty

PHOTO = "PHOTO"

#: Bytes of stored photos for one task of ``attach_bytes_by_photo``: Parquet lists the distinct values of a file's
#: column up to 1 MB, and a few large photos may meet in one task.
PHOTO_BYTES_PER_TASK = 256_000
MAX_PHOTO_TASKS = 20_000


def alert_caption(label: Column, location: Column, timestamp: Column) -> Column:
    """'This <label> has been detected by the camera installed in <location>
    at <timestamp>', text copied verbatim with null as '', no full stop."""
    return F.concat(F.lit("This "), or_empty(label),
                    F.lit(" has been detected by the camera installed in "), or_empty(location),
                    F.lit(" at "), or_empty(timestamp))


def photo_message(label: Column, location: Column, timestamp: Column, contents: Column) -> Column:
    """The alert value: caption plus the original bytes, named after the label."""
    return F.struct(
        alert_caption(label, location, timestamp).alias("caption"),
        F.struct(label.alias("name"), contents.alias("contents")).alias("photo"),
    )


def attach_bytes(events: DataFrame, image_files: DataFrame, name: str = "image") -> DataFrame:
    """Join each event to the full stored bytes of its file (inner join)."""
    contents = image_files.select(F.col("path").alias("source_file"), F.col("content").alias(name))
    return events.join(contents, on="source_file", how="inner")


def attach_bytes_by_photo(events: DataFrame, image_files: DataFrame, name: str = "image") -> DataFrame:
    """``attach_bytes`` for results in which most photos stand in many rows.

    All rows with a photo come from one task, and a task has few photos. Written as Parquet, such a
    result holds each photo of less than 1 MB about once instead of once a row. Beyond ``MAX_PHOTO_TASKS``
    tasks hold more photos, and more copies are written; the rows are the same.
    """
    stored = image_files.agg(F.sum("length")).first()[0] or 0
    tasks = min(stored // PHOTO_BYTES_PER_TASK + 1, MAX_PHOTO_TASKS)
    return attach_bytes(events.repartition(tasks, "source_file"), image_files.repartition(tasks, "path"), name)


def photo_alerts(alerts_with_bytes: DataFrame) -> DataFrame:
    """(msg_offset, message_type, photo_message) for alert rows carrying ``image``."""
    return alerts_with_bytes.select(
        "msg_offset",
        F.lit(PHOTO).alias("message_type"),
        photo_message(F.col("label"), F.col("location"), F.col("timestamp"), F.col("image"))
        .alias("photo_message"),
    )


def latitude_longitude_text(latitude: Column, longitude: Column) -> Column:
    """'lat,lon' with both texts verbatim and no space."""
    return F.concat(or_empty(latitude), F.lit(","), or_empty(longitude))


def tracking_documents(tracked: DataFrame, *extra) -> DataFrame:
    """Flat tracking documents for rows routed 'track' (plus ``extra`` columns)."""
    return tracked.select(
        "msg_offset", *extra,
        or_empty(F.col("location")).alias("locationname"),
        latitude_longitude_text(F.col("latitude"), F.col("longitude")).alias("latitudelongitude"),
        or_empty(F.col("timestamp")).alias("timestamp"),
        or_empty(F.col("label")).alias("predictionlabel"),
        F.col("probability"),
    )


def percent_text(probability: Column) -> Column:
    """Probability with exactly two decimals, half away from zero, '.' mark."""
    # float -> double is exact; the wide decimal keeps that value, and
    # decimal rounding is half-up (away from zero) on it.
    rounded = F.round(probability.cast("double").cast("decimal(38,18)"), 2)
    return rounded.cast("decimal(38,2)").cast("string")


def audit_message(source_file: Column, label: Column, probability: Column) -> Column:
    """'Best match for <file>: <label> (<p>% likely)'."""
    return F.concat(F.lit("Best match for "), or_empty(source_file), F.lit(": "), or_empty(label),
                    F.lit(" ("), percent_text(probability), F.lit("% likely)"))


def prediction_audit(classified: DataFrame) -> DataFrame:
    """(msg_offset, source_file, message) audit lines for classified rows."""
    return classified.select(
        "msg_offset", "source_file",
        audit_message(F.col("source_file"), F.col("label"), F.col("probability")).alias("message"))
