"""Sliding and tumbling alert windows, first sightings and the backfill."""

import tempfile

import pandas as pd
from pyspark.sql import functions as F

import plain
from tidewatch.functions.text import fold_value
from tidewatch.operators import sinks
from tidewatch.plans import detection
from test_events import py_event_ts


def _alerts(folder):
    det = plain.detections(folder)
    ev = plain.read(folder, "camera_events").merge(det[["msg_offset", "route", "label"]], on="msg_offset")
    ev["event_ts"] = pd.to_datetime([py_event_ts(t) for t in ev.timestamp], utc=True)
    ev["key"] = [fold_value(v) for v in ev.location]
    return ev


def _utc(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_localize("UTC") if ts.tzinfo is None else ts


def test_backfill_replaces_only_its_dates(spark, sf001):
    out = tempfile.mkdtemp(prefix="backfill-")
    whole = detection.detection_backfill(spark, sf001, "2026-03-01", "2026-06-03", output_dir=out).toPandas()
    batch = detection.detection_batch(spark, sf001).toPandas()
    assert sorted(whole.msg_offset) == sorted(batch.msg_offset)
    before = spark.read.parquet(f"{out}/result").toPandas()
    again = detection.detection_backfill(spark, sf001, "2026-04-01", "2026-04-07", output_dir=out).toPandas()
    after = spark.read.parquet(f"{out}/result").toPandas()
    assert len(after) == len(before)
    assert sorted(after.msg_offset) == sorted(before.msg_offset)
    inside = before[(before.ingest_date >= pd.Timestamp("2026-04-01").date())
                    & (before.ingest_date <= pd.Timestamp("2026-04-07").date())]
    assert sorted(again.msg_offset) == sorted(inside.msg_offset)
    outbox = spark.read.parquet(f"{out}/alert_outbox")
    assert outbox.count() == int((batch.route == "alert").sum())


def test_replaced_days_lose_rows_that_are_gone(spark, tmp_path):
    def replace(rows: list[tuple[str, int]], first: str, last: str) -> list[tuple[str, int]]:
        df = spark.createDataFrame(rows, "day string, n int").withColumn("day", F.col("day").cast("date"))
        sinks.replace_days(df, str(tmp_path / "table"), "day", first, last)
        stored = spark.read.schema(df.schema).parquet(str(tmp_path / "table"))
        return sorted((str(r.day), r.n) for r in stored.collect())

    assert replace([], "2026-01-01", "2026-01-03") == []
    rows = [("2026-01-01", 1), ("2026-01-02", 2), ("2026-01-03", 3)]
    assert replace(rows, "2026-01-01", "2026-01-03") == rows
    assert replace([("2026-01-01", 4)], "2026-01-01", "2026-01-02") == [("2026-01-01", 4), ("2026-01-03", 3)]
    assert replace([], "2026-01-01", "2026-01-01") == [("2026-01-03", 3)]
