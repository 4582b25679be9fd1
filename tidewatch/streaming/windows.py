"""Hourly counts of sightings whose windows close as the topic goes on.

A sighting counts if it arrives within ``patience`` of its capture. So a window can't grow any more
once the topic's latest arrival lies ``patience`` behind its end; its rows are then written for good, and later batches
don't read them. Only open windows are carried from batch to batch. The clock is the time of arrival:
a camera whose own clock runs ahead closes no window.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import sinks
from tidewatch.streaming.keyed_table import KeyedTable

KEYS = ["window_start", "locationname", "predictionlabel"]
COUNTS = "window_start timestamp, locationname string, predictionlabel string, n bigint, total double"
HOUR = timedelta(hours=1)


def counted(sightings: DataFrame) -> DataFrame:
    """Sightings (event_ts, locationname, predictionlabel, probability) summed up by hour, place and label."""
    return (sightings.groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), *KEYS[1:])
            .agg(F.count(F.lit(1)).alias("n"), F.sum("probability").alias("total")))


def added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


class SightingWindows:
    """The windows of one stream, kept in the folder ``out``.

    ``sightings`` picks the sightings to count from a batch of messages. Each batch writes the windows that it closes
    and, as its last step, those still open; readers go by the newest table of open windows, so a
    batch that stopped halfway stays unseen and replaces its own output when it is tried again.

    Topics deliver messages in order of arrival. Should one come so far out of order that its
    window is closed, it is kept aside as a straggler and added when the result is read.
    """

    def __init__(self, spark: SparkSession, out: str, sightings: Callable[[DataFrame], DataFrame], patience: timedelta):
        self.spark, self.out, self.sightings, self.patience = spark, out, sightings, patience
        self.open = KeyedTable(spark, f"{out}/open", KEYS)
        self.clock = KeyedTable(spark, f"{out}/clock", [])

    def _closed_by(self, arrival: int) -> Column:
        """Whether a window is final when the latest message arrived at ``arrival``, in microseconds."""
        return F.col("window_start") + F.lit(HOUR + self.patience) <= F.timestamp_micros(F.lit(arrival))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch's sightings and close the windows that have had their time."""
        clock, waiting = self.clock.before(batch_id), self.open.before(batch_id)
        before = clock.first()["latest"] if clock is not None else 0
        latest = batch.agg(F.greatest(F.max(F.unix_micros("ingest_ts")), F.lit(before))).first()[0]

        path = f"{self.out}/_counted/batch_id={batch_id}"
        sinks.write_table(counted(self.sightings(batch)), path)
        fresh = self.spark.read.schema(COUNTS).parquet(path)
        sinks.write_batch(fresh.where(self._closed_by(before)), f"{self.out}/stragglers", batch_id)

        growing = fresh.where(~self._closed_by(before))
        if waiting is not None:
            growing = added_up(growing.unionByName(waiting))
        sinks.write_batch(growing.where(self._closed_by(latest)), f"{self.out}/closed", batch_id)
        self.clock.replace(self.spark.range(1).select(F.lit(latest).alias("latest")), batch_id)
        self.open.replace(growing.where(~self._closed_by(latest)), batch_id)

    def _written(self, name: str, last: int) -> DataFrame:
        table = self.spark.read.schema(f"{COUNTS}, batch_id int").parquet(f"{self.out}/{name}")
        return table.where(F.col("batch_id") <= last).drop("batch_id")

    def read(self) -> DataFrame:
        """All windows so far with n, avg_probability and ``is_open``, which is true for those that may still grow."""
        last = self.open.latest_version()
        if last is None:
            closed = waiting = self.spark.createDataFrame([], COUNTS)
        else:
            closed, waiting = self._written("closed", last), self.open.before(last + 1)
            stragglers = self._written("stragglers", last)
            if not stragglers.isEmpty():
                closed = added_up(closed.unionByName(stragglers))
        rows = closed.withColumn("is_open", F.lit(False)).unionByName(waiting.withColumn("is_open", F.lit(True)))
        return rows.select(*KEYS, "n", (F.col("total") / F.col("n")).alias("avg_probability"), "is_open")
