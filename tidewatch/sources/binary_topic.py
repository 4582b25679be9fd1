"""Camera events from a topic of binary Avro messages, as the cameras' connector writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.operators import sinks
from tidewatch.schemas import EVENT_FIELDS


def decoded_events(messages: DataFrame, schema_id: int = 1) -> DataFrame:
    """Messages (msg_offset, key, value) with their six event fields as text, and ``reason``.

    ``bad_header`` marks a value that doesn't begin with the header of schema ``schema_id``, ``bad_body`` one whose
    rest isn't exactly six texts; their fields are null. A null value has no header. Works on streams as well.
    """
    header = avro.header(schema_id)
    begins = F.coalesce(F.substring("value", 1, len(header)) == F.lit(header), F.lit(False))
    rows = messages.select("msg_offset", "key", "value", begins.alias("begins"), F.substring(
        "value", F.lit(len(header) + 1), F.octet_length("value")).alias("body"))
    reason = F.when(~F.col("begins"), "bad_header").when(~F.col("whole"), "bad_body")
    rows = avro.with_strings(rows, "body", EVENT_FIELDS).withColumn("reason", reason)
    return rows.select("msg_offset", "key", *(F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in EVENT_FIELDS),
                       "reason", "value")


def decode_batch(messages: DataFrame, out: str, batch_id: int = 0, schema_id: int = 1) -> DataFrame:
    """Write a batch of messages as events, and the damaged ones with their raw bytes to ``quarantine``.

    Returns one row per message. Trying a batch again replaces what it wrote, so this serves ``foreachBatch`` too.
    """
    spark, staged = messages.sparkSession, f"{out}/_decoded/batch_id={batch_id}"
    raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    sinks.write_table(decoded_events(messages, schema_id).withColumn("value", raw), staged)
    rows = spark.read.parquet(staged)
    sinks.write_batch(rows.where("reason IS NULL").drop("reason", "value"), f"{out}/events", batch_id)
    sinks.write_batch(rows.where("reason IS NOT NULL").select("msg_offset", "key", "value", "reason"), f"{out}/quarantine", batch_id)
    return rows.drop("value")
