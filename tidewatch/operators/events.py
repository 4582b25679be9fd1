"""Event-level parsing, validation and re-delivery handling.

All column work is built-in except text cleaning (Unicode composition),
which runs in a batched pandas UDF over distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import geo, text, timeparse
from tidewatch.schemas import EVENT_FIELDS

# Columns that identify a re-delivery: the key and the six event fields.
COPY_KEY = ["msg_key", *EVENT_FIELDS]


def with_event_time(events: DataFrame) -> DataFrame:
    """Add event_ts (UTC instant or null) and delay_seconds."""
    ts = timeparse.parse_event_ts(F.col("timestamp"))
    return (events.withColumn("event_ts", ts)
            .withColumn("delay_seconds", timeparse.delay_seconds(F.col("ingest_ts"), F.col("event_ts"))))


def with_point(events: DataFrame) -> DataFrame:
    """Add lat, lon (null when unparsable or out of range) and point."""
    return (events.withColumn("lat", geo.parse_latitude(F.col("latitude")))
            .withColumn("lon", geo.parse_longitude(F.col("longitude")))
            .withColumn("point", geo.point(F.col("lat"), F.col("lon"))))


def with_location_key(events: DataFrame) -> DataFrame:
    """Add the cleaned, lower-cased place key of ``location``."""
    return events.withColumn("location_key", text.location_key(F.col("location")))


def topic_view(events: DataFrame) -> DataFrame:
    """Keyed messages with the six event fields as text, null made ''."""
    return events.select(
        "msg_offset", F.col("msg_key").alias("key"),
        *[text.or_empty(F.col(c)).alias(c) for c in EVENT_FIELDS],
        "ingest_ts")


def normalized_text(events: DataFrame) -> DataFrame:
    """Cleaned copies of camera, place and path text, with the place key."""
    return events.select(
        "msg_offset",
        text.clean_text(F.col("camera_id")).alias("camera_id"),
        text.clean_text(F.col("location")).alias("location"),
        text.location_key(F.col("location")).alias("location_key"),
        text.clean_text(F.col("source_file")).alias("source_file"))


def geo_points(events: DataFrame) -> DataFrame:
    """(msg_offset, lat, lon, point) per message."""
    return with_point(events).select("msg_offset", "lat", "lon", "point")


def event_times(events: DataFrame) -> DataFrame:
    """(msg_offset, event_ts, delay_seconds) per message."""
    return with_event_time(events).select("msg_offset", "event_ts", "delay_seconds")


def validation_failures(events: DataFrame) -> DataFrame:
    """One row per (message, failed check): missing fields, bad coordinates
    and bad timestamps. An empty field yields only 'missing_field'."""
    checks = []
    for name in EVENT_FIELDS:
        value = F.col(name)
        missing = value.isNull() | (value == F.lit(""))
        checks.append(F.when(missing, F.struct(F.lit("missing_field").alias("check"),
                                                F.lit(name).alias("field"), value.alias("value"))))
    present = {name: F.col(name).isNotNull() & (F.col(name) != F.lit("")) for name in EVENT_FIELDS}
    checks.append(F.when(present["latitude"] & geo.parse_latitude(F.col("latitude")).isNull(),
                         F.struct(F.lit("bad_latitude").alias("check"), F.lit("latitude").alias("field"),
                                  F.col("latitude").alias("value"))))
    checks.append(F.when(present["longitude"] & geo.parse_longitude(F.col("longitude")).isNull(),
                         F.struct(F.lit("bad_longitude").alias("check"), F.lit("longitude").alias("field"),
                                  F.col("longitude").alias("value"))))
    checks.append(F.when(present["timestamp"] & timeparse.parse_event_ts(F.col("timestamp")).isNull(),
                         F.struct(F.lit("bad_timestamp").alias("check"), F.lit("timestamp").alias("field"),
                                  F.col("timestamp").alias("value"))))
    failures = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return (events.select("msg_offset", F.explode(failures).alias("f"))
            .select("msg_offset", "f.check", "f.field", "f.value"))


def copy_groups(events: DataFrame) -> DataFrame:
    """Per group of copies: first_offset, copies, first_ingest, last_ingest.

    Grouping on the seven columns treats nulls as equal; partial aggregation
    keeps the shuffle to one row per group per task.
    """
    return (events.groupBy(*COPY_KEY)
            .agg(F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"),
                 F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest")))


def redelivered(events: DataFrame) -> DataFrame:
    """Groups of two or more copies of one message."""
    return (copy_groups(events).where(F.col("copies") >= 2)
            .select("first_offset", "copies", "first_ingest", "last_ingest"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """The first delivery (smallest msg_offset) of every group of copies."""
    first = events.groupBy(*COPY_KEY).agg(
        F.min(F.struct("msg_offset", "msg_partition", "ingest_ts")).alias("first"))
    return first.select(
        F.col("first.msg_offset").alias("msg_offset"), "msg_key", *EVENT_FIELDS,
        F.col("first.ingest_ts").alias("ingest_ts"))


def late_or_early(events: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Messages with a readable capture time that arrived too late or before capture."""
    timed = with_event_time(events).where(F.col("event_ts").isNotNull())
    kind = (F.when(F.col("delay_seconds") > F.lit(max_delay_seconds), F.lit("late"))
            .when(F.col("delay_seconds") < F.lit(0.0), F.lit("early")))
    return (timed.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("msg_offset", "camera_id", "event_ts", "ingest_ts", "delay_seconds", "kind"))


def camera_location_variants(events: DataFrame) -> DataFrame:
    """Cameras reporting more than one location text, key or coordinate pair."""
    cameras = events.where(F.col("camera_id").isNotNull() & (F.col("camera_id") != F.lit("")))
    # Distinct (camera, place text) first, so the key is cleaned per spelling.
    texts = with_location_key(cameras.select("camera_id", "location").distinct())
    by_text = texts.groupBy("camera_id").agg(
        F.count_distinct(F.col("location")).alias("n_locations"),
        F.count_distinct(F.col("location_key")).alias("n_location_keys"))
    located = with_point(cameras.select("camera_id", "latitude", "longitude"))
    pair = F.when(F.col("point").isNotNull(), F.struct("lat", "lon"))
    by_point = located.groupBy("camera_id").agg(F.count_distinct(pair).alias("n_points"))
    result = by_text.join(by_point, on="camera_id", how="inner")
    return result.where((F.col("n_locations") > 1) | (F.col("n_location_keys") > 1) | (F.col("n_points") > 1))


def location_name_variants(events: DataFrame) -> DataFrame:
    """Place keys with two or more distinct raw spellings.

    Messages are first counted per raw text (a small table), so the key
    cleaning and the per-key grouping run over distinct spellings only.
    """
    per_text = (events.where(F.col("location").isNotNull())
                .groupBy("location").agg(F.count(F.lit(1)).alias("n")))
    keyed = with_location_key(per_text).where(F.col("location_key").isNotNull())
    # canonical: most messages, ties to the smallest text.
    ranked = F.struct((-F.col("n")).alias("neg_n"), F.col("location").alias("text"))
    grouped = keyed.groupBy("location_key").agg(
        F.array_sort(F.collect_list("location")).alias("variants"),
        F.sum("n").alias("n_messages"),
        F.min(ranked).alias("best"))
    return (grouped.where(F.size("variants") >= 2)
            .select("location_key", "variants", F.col("n_messages").cast("long"),
                    F.col("best.text").alias("canonical")))


def ordered_steps(df: DataFrame, key: str, ts: str, bucket_micros: int) -> DataFrame:
    """Each row with the previous ``ts`` of its ``key`` (``prev_ts``).

    Skew-safe form of ``lag(ts) over (partition by key order by ts)``: rows
    are windowed per (key, time bucket) so a hot key spreads over many tasks;
    the first row of a bucket takes the last ``ts`` of the nearest earlier
    non-empty bucket, found on the much smaller per-bucket summary.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    stepped = bucketed.withColumn("_lag", F.lag(ts).over(in_bucket))
    summary = bucketed.groupBy(key, "_bucket").agg(F.max(ts).alias("_bucket_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_carry", F.lag("_bucket_last").over(across)).select(key, "_bucket", "_carry")
    joined = stepped.join(summary, on=[key, "_bucket"], how="left")
    return (joined.withColumn("prev_ts", F.coalesce(F.col("_lag"), F.col("_carry")))
            .drop("_bucket", "_lag", "_carry"))
