"""Detection on a topic whose photos are uploaded late.

``late_image_recovery`` holds a message until its photo is stored, for a limited time.
``detection_stream_restart`` drops it, as the plain detection stream does, but judges each message by
the store as it was when that message was processed, also after a stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import sinks
from tidewatch.operators.detection import DEFAULT_WATCHLIST, Detection
from tidewatch.plans.detection import publish_detections
from tidewatch.schemas import TOPIC_MESSAGE
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import FieldTables
from tidewatch.streaming.keyed_table import KeyedTable
from tidewatch.streaming.runner import await_bounded
from tidewatch.streaming.sources import event_table_stream, topic_folder_stream

RECOVERY_COLUMNS = ["msg_offset", "camera_id", "outcome", "ready_at", "route", "label", "probability", "reason"]
RESTART_COLUMNS = ["msg_offset", "camera_id", "processed_at", "route", "label", "probability", "reason"]
VERDICT = ["route", "label", "probability", "reason"]


class CommitLog:
    """Batches whose outputs are all written. Readers skip the others, so a stop between two writes stays unseen."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.path = spark, f"{out}/commits"

    def add(self, batch_id: int) -> None:
        self.spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")

    def committed(self, table: str) -> DataFrame:
        """The rows of a table kept by ``batch_id`` that belong to finished batches."""
        done = self.spark.read.parquet(self.path).select(F.col("batch").cast("int").alias("batch_id")).distinct()
        return self.spark.read.parquet(table).join(done, "batch_id", "left_semi")


def _started(events: DataFrame, process: Callable[[DataFrame, int], None], out: str):
    return (events.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True).start())


class PhotoWait:
    """Messages that wait for their photo, held in a table of the output folder between batches.

    ``wait`` is the longest time from a message's arrival to its photo's. The clock is the latest arrival in
    the topic. What becomes of a message depends on its own times alone, so neither the batches nor their
    order matter, and a batch that is tried again replaces what it wrote.
    """

    def __init__(self, detection: Detection, out: str, wait: timedelta):
        self.detection, self.out, self.wait = detection, out, wait
        self.spark = detection.tables.spark
        self.held = KeyedTable(self.spark, f"{out}/held", ["msg_offset"])
        self.log = CommitLog(self.spark, out)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Settle the messages, new or held, whose photo is there or whose wait is over; hold the rest."""
        earlier = self.held.before(batch_id)
        waiting = batch if earlier is None else batch.unionByName(earlier)
        path = f"{self.out}/_waiting/batch_id={batch_id}"
        sinks.write_table(waiting.select(*TOPIC_MESSAGE.names), path)
        waiting = self.spark.read.parquet(path)
        now = waiting.agg(F.max("ingest_ts")).first()[0]
        judged = self._judged(waiting, F.lit(now).cast("timestamp"), path + "-judged")
        self._publish(judged.where("outcome IS NOT NULL"), self.out, batch_id)
        self.held.replace(judged.where("outcome IS NULL").select(*TOPIC_MESSAGE.names), batch_id)
        self.log.add(batch_id)

    def _judged(self, waiting: DataFrame, now: Column | None, path: str) -> DataFrame:
        """``waiting`` with ready_at and outcome, which is null for messages to hold. Without ``now`` all waits are over."""
        photos = self.detection.tables.image_files.select(F.col("path").alias("source_file"), "modified")
        last = F.col("ingest_ts") + F.lit(self.wait)
        stored = F.lit(True) if now is None else F.col("modified") <= now
        outcome = (F.when(F.col("modified") <= F.col("ingest_ts"), F.lit("direct"))
                   .when((F.col("modified") <= last) & stored, F.lit("recovered"))
                   .when(F.lit(True) if now is None else last < now, F.lit("expired")))
        rows = waiting.join(photos, "source_file", "left").withColumn("outcome", outcome).withColumn(
            "ready_at", F.when(F.col("outcome") != "expired", F.greatest("ingest_ts", "modified"))).drop("modified")
        sinks.write_table(rows, path)
        return self.spark.read.parquet(path)

    def _publish(self, settled: DataFrame, out: str, batch_id: int) -> None:
        expired = settled.where("outcome = 'expired'")
        staged = f"{out}/_staged/batch_id={batch_id}"
        sinks.write_table(self.detection.classified(settled.where("outcome != 'expired'"), only_named_files=True), staged)
        classified = self.spark.read.parquet(staged)
        publish_detections(classified, self.detection.tables.image_files, out, batch_id)
        sinks.write_batch(expired.select("msg_offset", "camera_id", "source_file", "ingest_ts"), f"{out}/expired", batch_id)
        none = [F.lit(None).cast(classified.schema[name].dataType).alias(name) for name in VERDICT]
        sinks.write_batch(classified.select(*RECOVERY_COLUMNS).unionByName(expired.select(*RECOVERY_COLUMNS[:4], *none)),
                          f"{out}/outcomes", batch_id)

    def outcomes_at_end(self) -> DataFrame:
        """All outcomes of a topic that has ended, as they stand when every wait is over.

        Messages still held are published to a folder of their own, ``closing``, and stay
        held: should the topic go on after all, later batches settle them and the next end replaces that folder.
        """
        closing = f"{self.out}/closing"
        rest = self._judged(self.held.read(), None, f"{closing}/_judged")
        self._publish(rest, closing, 0)
        return (self.log.committed(f"{self.out}/outcomes").select(*RECOVERY_COLUMNS)
                .unionByName(self.spark.read.parquet(f"{closing}/outcomes").select(*RECOVERY_COLUMNS)))


def late_image_recovery(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        wait: timedelta = timedelta(hours=24), topic_folder: str | None = None,
                        max_files_per_trigger: int | None = None,
                        watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Classify every message once its photo is stored, within ``wait`` of its arrival.

    Writes alerts, tracking documents, rejects and expired messages, and returns one row per message:
    direct if the photo was there on arrival, recovered if it came in time, else expired. A further run with the
    same ``output_dir`` goes on with the messages held by the last.
    """
    out = output_dir or fresh_dir(spark, "late-images")
    waits = PhotoWait(Detection(FieldTables(spark, tables_dir), watchlist), out, wait)
    events = (topic_folder_stream(spark, topic_folder, max_files_per_trigger=max_files_per_trigger) if topic_folder
              else event_table_stream(spark, tables_dir, max_files_per_trigger, "field_messages"))
    await_bounded(_started(events, waits.process, out))
    return waits.outcomes_at_end()


def processed_at(ingest_ts: Column, stop: datetime, restart: datetime) -> Column:
    """When a message is processed: on arrival, or at the restart if it arrived while the stream stood still."""
    return F.when((ingest_ts >= F.lit(stop)) & (ingest_ts < F.lit(restart)), F.lit(restart)).otherwise(ingest_ts)


def detect_by_store_of_the_time(detection: Detection, out: str, stop: datetime, restart: datetime) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: detection on the messages whose photo was stored when they were processed."""
    spark, log = detection.tables.spark, CommitLog(detection.tables.spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        photos = detection.tables.image_files.select(F.col("path").alias("source_file"), "modified")
        timed = batch.withColumn("processed_at", processed_at(F.col("ingest_ts"), stop, restart))
        there = timed.join(photos, "source_file").where(F.col("modified") <= F.col("processed_at")).drop("modified")
        staged = f"{out}/_staged/batch_id={batch_id}"
        sinks.write_table(detection.classified(there, only_named_files=True), staged)
        classified = spark.read.parquet(staged)
        publish_detections(classified, detection.tables.image_files, out, batch_id)
        sinks.write_batch(classified.select(*RESTART_COLUMNS), f"{out}/processed", batch_id)
        log.add(batch_id)

    return process


def detection_stream_restart(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             stop: datetime = datetime(2026, 5, 21, 12, tzinfo=timezone.utc),
                             restart: datetime = datetime(2026, 5, 22, tzinfo=timezone.utc),
                             max_files_per_trigger: int | None = None,
                             watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Run the detection stream up to ``stop`` and again from ``restart``, while photos keep arriving.

    The second run starts from the first one's checkpoint, with the messages that gathered in the meantime.
    A message is dropped for good if its photo wasn't stored when the message was processed.
    """
    out = output_dir or fresh_dir(spark, "detection-restart")
    topic, messages = f"{out}/_topic", FieldTables(spark, tables_dir).camera_events.select(*TOPIC_MESSAGE.names)
    process = detect_by_store_of_the_time(Detection(FieldTables(spark, tables_dir), watchlist), out, stop, restart)
    for arrived in (F.col("ingest_ts") < F.lit(stop), F.col("ingest_ts") >= F.lit(stop)):
        messages.where(arrived).write.mode("append").parquet(topic)
        await_bounded(_started(topic_folder_stream(spark, topic, max_files_per_trigger=max_files_per_trigger), process, out))
    return CommitLog(spark, out).committed(f"{out}/processed").select(*RESTART_COLUMNS)
