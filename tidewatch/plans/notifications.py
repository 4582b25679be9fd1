"""Messages for people and search index: alerts spaced out in time, and tracking documents in binary form."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.functions.text import or_empty
from tidewatch.operators import messages, sinks
from tidewatch.operators.detection import Detection
from tidewatch.plans.detection import tracking_outbox
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import Tables

#: Alerts of one camera are put in order by pieces of this length, so that a busy camera isn't one task.
PIECE_MICROS = 6 * 3600 * 1_000_000


def _linked(alerts: DataFrame, quiet: timedelta) -> DataFrame:
    """``alerts`` (camera, at in microseconds, msg_offset) with ``place``, their number within the camera from 0,
    and ``onward``, the place of the first alert that may follow: one at least ``quiet`` later."""
    wait = round(quiet.total_seconds() * 1_000_000)
    rows = alerts.withColumn("counts", F.lit(1)).unionByName(
        alerts.withColumn("at", F.col("at") + wait).withColumn("counts", F.lit(0))).withColumn("piece", F.floor(F.col("at") / PIECE_MICROS))
    # A mark stands before the alerts of its own moment, and what stands before it in its piece is counted.
    within = Window.partitionBy("camera", "piece").orderBy("at", "counts", "msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("camera").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("camera", "piece").agg(F.sum("counts").alias("n")).select(
        "camera", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = (rows.withColumn("before", F.coalesce(F.sum("counts").over(within), F.lit(0))).join(pieces, ["camera", "piece"])
              .withColumn("number", F.col("start") + F.col("before")))
    both = placed.groupBy("msg_offset").agg(
        F.any_value("camera").alias("camera"), F.max(F.when(F.col("counts") == 1, F.col("number"))).alias("place"),
        F.max(F.when(F.col("counts") == 0, F.col("number"))).alias("onward"))
    return both.withColumn("onward", F.greatest("onward", F.col("place") + 1))


def spaced(alerts: DataFrame, quiet: timedelta, work: str) -> DataFrame:
    """(msg_offset, held_back) of the alerts to send, so that a camera's are ``quiet`` or more apart.

    Each alert sent decides which is next. Every alert is linked to the one that would follow it, and
    the links are followed from each camera's first alert in steps that double, so a
    camera with many alerts takes few rounds and is spread over all tasks. ``work`` is a folder for the rounds.
    """
    spark = alerts.sparkSession
    sinks.write_table(_linked(alerts, quiet), f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    jumps, sent = links.select("camera", "place", "onward"), links.where("place = 0").select("camera", "place")
    for step in range(64):
        landed = sent.join(jumps, ["camera", "place"]).select("camera", F.col("onward").alias("place"))
        ahead = jumps.select("camera", F.col("place").alias("onward"), F.col("onward").alias("beyond"))
        sinks.write_table(sent.unionByName(landed), f"{work}/sent-{step}")
        sinks.write_table(jumps.join(ahead, ["camera", "onward"]).select("camera", "place", F.col("beyond").alias("onward")),
                          f"{work}/jumps-{step}")
        sent, jumps = spark.read.parquet(f"{work}/sent-{step}"), spark.read.parquet(f"{work}/jumps-{step}")
        if jumps.isEmpty():
            break
    totals = links.groupBy("camera").agg(F.count("*").alias("total"))
    following = F.lead("place").over(Window.partitionBy("camera").orderBy("place"))
    return (links.join(sent, ["camera", "place"]).join(totals, "camera")
            .select("msg_offset", (F.coalesce(following, "total") - F.col("place") - 1).alias("held_back")))


def alert_notifications(spark: SparkSession, tables_dir: str, quiet: timedelta = timedelta(minutes=15),
                        output_dir: str | None = None) -> DataFrame:
    """The alerts to send to people: a camera's first, then none until ``quiet`` has passed since the last one sent.

    ``held_back`` counts the camera's alerts left out before its next one.
    """
    out = output_dir or fresh_dir(spark, "notifications")
    alerts = Detection(Tables(spark, tables_dir)).routed(["alert"]).select(
        "msg_offset", "camera_id", "ingest_ts", messages.alert_caption(F.col("label"), F.col("location"), F.col("timestamp")).alias("caption"))
    sinks.write_table(alerts, f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    chosen = spaced(alerts.select(or_empty(F.col("camera_id")).alias("camera"), F.unix_micros("ingest_ts").alias("at"), "msg_offset"), quiet, out)
    return alerts.join(chosen, "msg_offset").select(
        "msg_offset", or_empty(F.col("camera_id")).alias("camera_id"), F.col("ingest_ts").alias("sent_at"), "caption", "held_back")


def tracking_topic_messages(spark: SparkSession, tables_dir: str, schema_id: int = 1, output_dir: str | None = None,
                            bootstrap_servers: str | None = None, topic: str = "tracking") -> DataFrame:
    """Tracking documents as the binary messages that the search index's connector reads.

    They go to ``topic`` where a broker is named, which needs Spark's Kafka connector, and to a folder otherwise.
    """
    out = output_dir or fresh_dir(spark, "tracking-topic")
    texts = (avro.string(F.col(name)) for name in ("locationname", "latitudelongitude", "timestamp", "predictionlabel"))
    encoded = tracking_outbox(spark, tables_dir, f"{out}/outbox").select(
        "msg_offset", "key", avro.framed(schema_id, *texts, avro.float32(F.col("probability"))).alias("value"))
    sinks.write_table(encoded, f"{out}/messages")
    written = spark.read.parquet(f"{out}/messages")
    if bootstrap_servers:
        (written.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    return written
