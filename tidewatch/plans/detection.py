"""Detection jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame. Jobs whose purpose is to publish (the detection
run, the outboxes, the backfill) write their tables under ``output_dir``, by
default a fresh folder under the session's shared work folder, and return
what they wrote read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import messages, sinks
from tidewatch.operators.detection import DEFAULT_WATCHLIST, Detection, existing_events, missing_events
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import Tables

RESULT_COLUMNS = ["msg_offset", "camera_id", "route", "label", "probability", "reason"]


# SQL stating the same results, run by the tests in DuckDB (tables as views by name).
FILTER_EXISTING_IMAGES_SQL = """
SELECT msg_offset, camera_id, location, latitude, longitude, timestamp, source_file
FROM camera_events
WHERE source_file IN (SELECT path FROM image_files)
"""

MISSING_IMAGE_EVENTS_SQL = """
SELECT msg_offset, camera_id, source_file, ingest_ts
FROM camera_events e
WHERE e.source_file IS NULL
   OR NOT EXISTS (SELECT 1 FROM image_files f WHERE f.path = e.source_file)
"""


def _detection(spark: SparkSession, tables_dir: str, watchlist=DEFAULT_WATCHLIST) -> Detection:
    return Detection(Tables(spark, tables_dir), watchlist)


# ---------------------------------------------------------------------------
# Existence filter and bytes


def filter_existing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose image path names a stored file exactly."""
    t = Tables(spark, tables_dir)
    return existing_events(t.camera_events, t.image_files).select(
        "msg_offset", "camera_id", "location", "latitude", "longitude", "timestamp", "source_file")


def missing_image_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events dropped because their image file does not exist."""
    t = Tables(spark, tables_dir)
    return missing_events(t.camera_events, t.image_files).select(
        "msg_offset", "camera_id", "source_file", "ingest_ts")


def attach_image_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event whose image exists, with the file's whole bytes."""
    t = Tables(spark, tables_dir)
    events = t.camera_events.select("msg_offset", "source_file")
    return messages.attach_bytes_by_photo(events, t.image_files).select("msg_offset", "source_file", "image")


# ---------------------------------------------------------------------------
# Classification and routing


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept, non-rejected events with label, confidence and original bytes.

    Bytes are joined after classification, and only for rows that keep them.
    """
    d = _detection(spark, tables_dir)
    classified = d.classified().where(F.col("route") != F.lit("reject"))
    with_bytes = messages.attach_bytes_by_photo(classified, d.tables.image_files)
    return with_bytes.select("msg_offset", "camera_id", "location", "latitude", "longitude",
                             "timestamp", "source_file", "label", "probability", "image")


def route_detections(spark: SparkSession, tables_dir: str,
                     watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Classified events split into the alert side and the tracking side."""
    d = _detection(spark, tables_dir, watchlist)
    return (d.routed(["alert", "track"])
            .select("msg_offset", "label", F.col("route").alias("side")))


def alert_caption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caption text of each alert."""
    d = _detection(spark, tables_dir)
    alerts = d.routed(["alert"])
    return alerts.select("msg_offset", messages.alert_caption(
        F.col("label"), F.col("location"), F.col("timestamp")).alias("caption"))


def photo_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PHOTO messages for watchlist detections, carrying the original bytes."""
    d = _detection(spark, tables_dir)
    alerts = messages.attach_bytes(d.routed(["alert"]), d.tables.image_files)
    return messages.photo_alerts(alerts)


def tracking_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat tracking documents for tracked messages."""
    d = _detection(spark, tables_dir)
    return messages.tracking_documents(d.routed(["track"]))


def prediction_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     batch_id: int = 0) -> DataFrame:
    """One audit line per classified event, appended to the audit table.

    The number of classified events is observed on the written rows (a Spark
    ``Observation``, no extra pass) and recorded per run in ``runs``.
    """
    from pyspark.sql import Observation

    d = _detection(spark, tables_dir)
    audit = messages.prediction_audit(d.routed(["alert", "track"]))
    observation = Observation("prediction_audit")
    observed = audit.observe(observation, F.count(F.lit(1)).alias("classified"))
    out = output_dir or fresh_dir(spark, "prediction-audit")
    sinks.write_batch(observed, f"{out}/lines", batch_id)
    counts = spark.createDataFrame([(batch_id, int(observation.get.get("classified", 0)))],
                                   "batch_id long, classified long")
    sinks.write_partitions(counts, f"{out}/runs", ["batch_id"])
    return (spark.read.parquet(f"{out}/lines").where(F.col("batch_id") == batch_id)
            .select("msg_offset", "source_file", "message"))


def low_confidence_detections(spark: SparkSession, tables_dir: str, threshold: float = 20.0) -> DataFrame:
    """Classified messages below ``threshold`` percent, routing unchanged."""
    d = _detection(spark, tables_dir)
    return (d.routed(["alert", "track"])
            .where(F.col("probability") < F.lit(threshold).cast("float"))
            .select("msg_offset", "camera_id", "route", "label", "probability"))


def watchlist_alerts(spark: SparkSession, tables_dir: str,
                     watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Alerts per watchlist entry for a caller-given watchlist, zeros kept."""
    entries = list(dict.fromkeys(watchlist))
    d = _detection(spark, tables_dir, entries)
    alerts = d.routed(["alert"]).select("label", "camera_id")
    counts = alerts.groupBy("label").agg(F.count(F.lit(1)).alias("alerts"),
                                         F.count_distinct("camera_id").alias("n_cameras"))
    wanted = spark.createDataFrame([(e,) for e in entries], "label string")
    return (wanted.join(counts, on="label", how="left")
            .select("label", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                    F.coalesce("n_cameras", F.lit(0)).cast("long").alias("n_cameras")))


def event_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message accounted for as dropped, rejected, alerted or tracked."""
    counts = _detection(spark, tables_dir).outcome_counts()
    return counts.withColumn(
        "balanced", F.col("input") == F.col("dropped") + F.col("rejected") + F.col("alerts") + F.col("tracked"))


# ---------------------------------------------------------------------------
# The whole job, with its outputs


def publish_detections(classified: DataFrame, image_files: DataFrame, out: str, batch_id: int,
                       days: tuple[date | str, date | str] | None = None) -> None:
    """Write the result, alert outbox, tracking outbox and reject table.

    ``classified`` should already be materialised (read back or persisted):
    every output is derived from the same rows, so a file appearing or
    vanishing mid-run cannot make the outputs disagree. With ``days`` (first
    and last), the outputs are kept by ``ingest_date`` instead of by batch,
    and those days are replaced.
    """
    def write(df: DataFrame, name: str) -> None:
        if days is None:
            sinks.write_batch(df, f"{out}/{name}", batch_id)
        else:
            sinks.replace_days(df, f"{out}/{name}", "ingest_date", *days)

    keep = ["ingest_date"] if days else []
    write(classified.select(*RESULT_COLUMNS, *keep), "result")
    alerts = messages.attach_bytes(classified.where(F.col("route") == "alert"), image_files)
    write(alerts.select("msg_offset", F.col("msg_key").alias("key"), F.lit(messages.PHOTO).alias("message_type"),
                        messages.photo_message(F.col("label"), F.col("location"), F.col("timestamp"),
                                               F.col("image")).alias("photo_message"), *keep),
          "alert_outbox")
    tracked = classified.where(F.col("route") == "track").withColumnRenamed("msg_key", "key")
    docs = messages.tracking_documents(tracked, "key", *keep)
    write(docs.select("msg_offset", "key", "locationname", "latitudelongitude", "timestamp",
                      "predictionlabel", "probability", *keep), "tracking_outbox")
    write(classified.where(F.col("route") == "reject")
          .select("msg_offset", "camera_id", "source_file", "reason", *keep), "rejects")


def staged_counts(events: DataFrame, classified: DataFrame) -> DataFrame:
    """input, dropped, rejected, alerts, tracked from the staged rows.

    Kept rows are counted from the already-written classified table, so the
    images are not probed again; input is a plain count of the messages.
    """
    kept = classified.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("route") == "reject").alias("rejected"),
        F.count_if(F.col("route") == "alert").alias("alerts"),
        F.count_if(F.col("route") == "track").alias("tracked")).first()
    n_input = events.count()
    spark = classified.sparkSession
    return spark.createDataFrame(
        [(n_input, n_input - kept["kept"], kept["rejected"], kept["alerts"], kept["tracked"])],
        "input long, dropped long, rejected long, alerts long, tracked long")


def detection_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Run detection once over all events and publish every output.

    Writes ``result``, ``alert_outbox`` (photo alerts keyed by message key),
    ``tracking_outbox``, ``rejects`` and ``counts`` under ``output_dir``;
    returns the result rows.
    """
    d = _detection(spark, tables_dir, watchlist)
    out = output_dir or fresh_dir(spark, "detection")
    classified_path = f"{out}/classified"
    sinks.write_table(d.classified(), classified_path)
    classified = spark.read.parquet(classified_path)
    publish_detections(classified, d.tables.image_files, out, 0)
    sinks.write_table(staged_counts(d.events(), classified), f"{out}/counts")
    return spark.read.parquet(f"{out}/result").select(*RESULT_COLUMNS)


def alert_outbox(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 batch_id: int = 0) -> DataFrame:
    """Append keyed photo alerts to the outbox, replacing a replayed batch."""
    d = _detection(spark, tables_dir)
    out = output_dir or fresh_dir(spark, "alert-outbox")
    alerts = messages.attach_bytes(d.routed(["alert"]), d.tables.image_files)
    rows = alerts.select(
        "msg_offset", F.col("msg_key").alias("key"), F.lit(messages.PHOTO).alias("message_type"),
        messages.photo_message(F.col("label"), F.col("location"), F.col("timestamp"), F.col("image"))
        .alias("photo_message"))
    sinks.write_batch(rows, out, batch_id)
    return spark.read.parquet(out).where(F.col("batch_id") == batch_id).drop("batch_id")


def tracking_outbox(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    batch_id: int = 0) -> DataFrame:
    """Append keyed tracking documents to the outbox, replacing a replay."""
    d = _detection(spark, tables_dir)
    out = output_dir or fresh_dir(spark, "tracking-outbox")
    tracked = d.routed(["track"]).withColumnRenamed("msg_key", "key")
    rows = messages.tracking_documents(tracked, "key").select(
        "msg_offset", "key", "locationname", "latitudelongitude", "timestamp", "predictionlabel", "probability")
    sinks.write_batch(rows, out, batch_id)
    return spark.read.parquet(out).where(F.col("batch_id") == batch_id).drop("batch_id")


def detection_backfill(spark: SparkSession, tables_dir: str, first_date: str | date | None = None,
                       last_date: str | date | None = None, output_dir: str | None = None) -> DataFrame:
    """Re-run detection for a range of ingest dates and replace exactly those
    dates in the result, outboxes and reject table.

    Outputs are partitioned by ``ingest_date``. The chosen dates are replaced,
    also where they have no rows any more, and every other date stays as it
    was, so running the backfill twice equals running it once. Only files
    that the chosen messages name are checked. Without dates, the range is
    every ingest date present.
    """
    from tidewatch.functions.timeparse import utc_date, utc_day_start

    d = _detection(spark, tables_dir)
    out = output_dir or fresh_dir(spark, "backfill")
    dated = d.events().withColumn("ingest_date", utc_date(F.col("ingest_ts")))
    if first_date is None or last_date is None:
        bounds = dated.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).first()
        first_date = first_date or bounds["lo"]
        last_date = last_date or bounds["hi"]
    # Bounds on the stored column let the scan skip data of other days.
    events = dated.where((F.col("ingest_ts") >= utc_day_start(F.lit(first_date).cast("date")))
                         & (F.col("ingest_ts") < utc_day_start(F.date_add(F.lit(last_date).cast("date"), 1))))
    staged = f"{out}/_staged/{first_date}_{last_date}"
    sinks.write_table(d.classified(events, only_named_files=True), staged)
    classified = spark.read.parquet(staged)
    publish_detections(classified, d.tables.image_files, out, 0, days=(first_date, last_date))
    result = spark.read.schema(classified.select(*RESULT_COLUMNS, "ingest_date").schema).parquet(f"{out}/result")
    return (result.where(F.col("ingest_date").between(F.lit(first_date).cast("date"),
                                                      F.lit(last_date).cast("date")))
            .select("msg_offset", "ingest_date", "route", "label", "probability", "reason"))


def late_image_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose image was written after the message reached the topic.

    A live job checks existence when it processes a message, so these events
    would have been dropped at arrival even though the file exists now; the
    lag tells how long the upload trailed the event.
    """
    t = Tables(spark, tables_dir)
    events = t.camera_events.select("msg_offset", "camera_id", "source_file", "ingest_ts")
    files = t.image_files.select(F.col("path").alias("source_file"), "modified")
    lag = (F.unix_micros("modified") - F.unix_micros("ingest_ts")) / F.lit(1_000_000.0)
    return (events.join(files, on="source_file", how="inner")
            .where(F.col("modified") > F.col("ingest_ts"))
            .select("msg_offset", "camera_id", "source_file", "ingest_ts", "modified", lag.alias("lag_seconds")))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per camera, ingest day and reason, for operators."""
    from tidewatch.functions.timeparse import utc_date

    rejects = _detection(spark, tables_dir).routed(["reject"])
    return (rejects.groupBy("camera_id", utc_date(F.col("ingest_ts")).alias("ingest_date"), "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("source_file").alias("files")))
