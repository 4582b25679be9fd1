"""Event-quality queries: topic view, parsing, validation, copies, clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import timeparse
from tidewatch.operators import events as E
from tidewatch.operators import sinks
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import Tables


# SQL stating the same results, run by the tests in DuckDB (tables as views by name, UTC).
EVENT_TOPIC_READ_SQL = """
SELECT msg_offset, msg_key AS key, coalesce(camera_id, '') AS camera_id, coalesce(location, '') AS location,
       coalesce(latitude, '') AS latitude, coalesce(longitude, '') AS longitude,
       coalesce(timestamp, '') AS timestamp, coalesce(source_file, '') AS source_file, ingest_ts
FROM camera_events
"""

REDELIVERED_EVENTS_SQL = """
SELECT min(msg_offset) AS first_offset, count(*) AS copies,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM camera_events
GROUP BY msg_key, camera_id, location, latitude, longitude, timestamp, source_file
HAVING count(*) >= 2
"""

DEDUP_EVENTS_SQL = """
SELECT msg_offset, msg_key, camera_id, location, latitude, longitude, timestamp, source_file, ingest_ts
FROM (SELECT *, row_number() OVER (
        PARTITION BY msg_key, camera_id, location, latitude, longitude, timestamp, source_file
        ORDER BY msg_offset) AS rn
      FROM camera_events)
WHERE rn = 1
"""

CAMERA_MISSING_IMAGE_RATE_SQL = """
SELECT e.camera_id, count(*) AS messages, count(*) FILTER (WHERE f.path IS NULL) AS missing,
       count(*) FILTER (WHERE f.path IS NULL) / count(*) AS missing_share
FROM camera_events e LEFT JOIN image_files f ON f.path = e.source_file
GROUP BY e.camera_id
"""

GEO_POINT_PARSE_SQL = """
WITH parsed AS (
  SELECT msg_offset,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat0,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon0
  FROM camera_events)
SELECT msg_offset, lat, lon,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {'lat': lat, 'lon': lon} END AS point
FROM (SELECT msg_offset,
             CASE WHEN abs(lat0) <= 90 THEN lat0 END AS lat,
             CASE WHEN abs(lon0) <= 180 THEN lon0 END AS lon
      FROM parsed)
"""

EVENT_TIME_PARSE_SQL = """
WITH parsed AS (
  SELECT msg_offset, ingest_ts,
         CASE WHEN regexp_full_match(timestamp,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                                 ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS event_ts
  FROM camera_events)
SELECT msg_offset, event_ts,
       (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds
FROM parsed
"""


_PARSED_TIMES_CTE = """
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                                 ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS event_ts
  FROM camera_events)
"""

LATE_EVENT_REPORT_SQL = "WITH " + _PARSED_TIMES_CTE + """
SELECT msg_offset, camera_id, event_ts, ingest_ts, delay_seconds,
       CASE WHEN delay_seconds > 3600 THEN 'late' ELSE 'early' END AS kind
FROM (SELECT *, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds FROM parsed)
WHERE event_ts IS NOT NULL AND (delay_seconds > 3600 OR delay_seconds < 0)
"""

CAMERA_UPTIME_HOURS_SQL = "WITH " + _PARSED_TIMES_CTE + """
SELECT camera_id, CAST(timezone('UTC', event_ts) AS DATE) AS day,
       CAST(count(DISTINCT hour(timezone('UTC', event_ts))) AS INTEGER) AS active_hours,
       count(*) AS messages
FROM parsed
WHERE camera_id IS NOT NULL AND camera_id <> '' AND event_ts IS NOT NULL
GROUP BY camera_id, CAST(timezone('UTC', event_ts) AS DATE)
"""

_PLAIN_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

EVENT_VALIDATION_SQL = "WITH " + _PARSED_TIMES_CTE + """,
checks AS (
  SELECT msg_offset, 'missing_field' AS "check", f.field, f.value
  FROM parsed, (VALUES ('camera_id'), ('location'), ('latitude'), ('longitude'), ('timestamp'),
                       ('source_file')) t(name),
       LATERAL (SELECT t.name AS field,
                       CASE t.name WHEN 'camera_id' THEN camera_id WHEN 'location' THEN location
                                   WHEN 'latitude' THEN latitude WHEN 'longitude' THEN longitude
                                   WHEN 'timestamp' THEN timestamp ELSE source_file END AS value) f
  WHERE f.value IS NULL OR f.value = ''
  UNION ALL
  SELECT msg_offset, 'bad_latitude', 'latitude', latitude FROM parsed
  WHERE latitude <> '' AND NOT coalesce(regexp_full_match(trim(latitude), """ + _PLAIN_DECIMAL + """)
                                        AND abs(TRY_CAST(trim(latitude) AS DOUBLE)) <= 90, false)
  UNION ALL
  SELECT msg_offset, 'bad_longitude', 'longitude', longitude FROM parsed
  WHERE longitude <> '' AND NOT coalesce(regexp_full_match(trim(longitude), """ + _PLAIN_DECIMAL + """)
                                         AND abs(TRY_CAST(trim(longitude) AS DOUBLE)) <= 180, false)
  UNION ALL
  SELECT msg_offset, 'bad_timestamp', 'timestamp', timestamp FROM parsed
  WHERE timestamp <> '' AND event_ts IS NULL)
SELECT msg_offset, "check", field, value FROM checks
"""


def event_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages with the six fields as text and null made ''.

    The topic is read whole (from the earliest offset) with the declared
    message schema, never an inferred one.
    """
    from tidewatch.schemas import TOPIC_MESSAGE
    from tidewatch.sources.tables import table_path

    topic = spark.read.schema(TOPIC_MESSAGE).parquet(table_path(tables_dir, "camera_events"))
    return E.topic_view(topic)


def event_text_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned event text for grouping (trimmed, collapsed, NFC) with the place key."""
    return E.normalized_text(Tables(spark, tables_dir).camera_events)


def geo_point_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed coordinates and point per message, null when unparsable or out of range."""
    return E.geo_points(Tables(spark, tables_dir).camera_events)


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture time as a UTC instant and the arrival delay per message."""
    return E.event_times(Tables(spark, tables_dir).camera_events)


def event_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failed check of a message, with the raw value."""
    return E.validation_failures(Tables(spark, tables_dir).camera_events)


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, grouped by their copy key."""
    return E.redelivered(Tables(spark, tables_dir).camera_events)


def dedup_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the event table with re-deliveries removed and return it."""
    out = output_dir or fresh_dir(spark, "dedup-events")
    sinks.write_table(E.first_deliveries(Tables(spark, tables_dir).camera_events), out)
    return spark.read.parquet(out)


def late_event_report(spark: SparkSession, tables_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Messages that arrived more than ``max_delay_seconds`` after capture, or before it."""
    return E.late_or_early(Tables(spark, tables_dir).camera_events, max_delay_seconds)


def camera_location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras reporting several place texts, keys or coordinate pairs."""
    return E.camera_location_variants(Tables(spark, tables_dir).camera_events)


def location_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place keys with several raw spellings, and the most used one."""
    return E.location_name_variants(Tables(spark, tables_dir).camera_events)


def camera_missing_image_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: messages, those with a missing image, and the share."""
    t = Tables(spark, tables_dir)
    events = t.camera_events.select("camera_id", "source_file")
    stored = t.image_files.select(F.col("path").alias("source_file"), F.lit(True).alias("stored"))
    flagged = events.join(stored, on="source_file", how="left")
    per_camera = flagged.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("stored").isNull()).alias("missing"))
    return per_camera.withColumn("missing_share", F.col("missing") / F.col("messages"))


def _timed_cameras(events: DataFrame) -> DataFrame:
    timed = E.with_event_time(events.where(F.col("camera_id").isNotNull() & (F.col("camera_id") != "")))
    return timed.where(F.col("event_ts").isNotNull())


def camera_silence_gaps(spark: SparkSession, tables_dir: str, gap_hours: float = 6.0) -> DataFrame:
    """Silent periods longer than ``gap_hours`` per camera, by capture time.

    Copies count once: distinct (camera, event_ts) values are ordered, with
    the skew-safe bucketed lag so a hot camera is split across tasks.
    """
    t = Tables(spark, tables_dir)
    instants = _timed_cameras(t.camera_events).select("camera_id", "event_ts").distinct()
    stepped = E.ordered_steps(instants, "camera_id", "event_ts", timeparse.MICROS_PER_DAY)
    hours = (F.unix_micros("event_ts") - F.unix_micros("prev_ts")) / F.lit(float(timeparse.MICROS_PER_HOUR))
    return (stepped.withColumn("gap_hours", hours)
            .where(F.col("gap_hours") > F.lit(gap_hours))
            .select("camera_id", F.col("prev_ts").alias("gap_start"), F.col("event_ts").alias("gap_end"),
                    "gap_hours"))


def camera_uptime_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and UTC day: hours with at least one event, and messages."""
    timed = _timed_cameras(Tables(spark, tables_dir).camera_events)
    return (timed.groupBy("camera_id", timeparse.utc_date(F.col("event_ts")).alias("day"))
            .agg(F.count_distinct(timeparse.utc_hour_of_day(F.col("event_ts"))).cast("int").alias("active_hours"),
                 F.count(F.lit(1)).alias("messages")))
