"""Hourly windows of the live stream: closed once, whatever the batches and the order of messages."""

from datetime import timedelta

import field
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from test_events import py_coord, py_event_ts
from tidewatch.streaming.windows import SightingWindows


def by_hand(folder):
    """(window, place, label) -> (count, mean probability, whether the window may still grow)."""
    photos, messages = field.photos(folder), field.messages(folder)
    latest, found = messages.ingest_ts.max(), {}
    for m in messages.itertuples():
        _, reason, label, probability = photos.get(m.source_file, (None, "missing", None, None))
        at = py_event_ts(m.timestamp)
        if field.route(reason, label) != "track" or at is None or None in (py_coord(m.latitude, 90), py_coord(m.longitude, 180)):
            continue
        at = pd.Timestamp(at)
        if m.ingest_ts - at <= timedelta(hours=2):
            found.setdefault((at.floor("h"), m.location or "", label), []).append(probability)
    return {key: (len(p), pytest.approx(sum(p) / len(p)), key[0] + timedelta(hours=3) > latest) for key, p in found.items()}


def as_dict(df):
    rows = df.withColumn("window_start", F.unix_micros("window_start")).collect()
    assert len({tuple(r[:3]) for r in rows}) == len(rows)
    return {(pd.Timestamp(r.window_start, unit="us", tz="UTC"), r.locationname, r.predictionlabel):
            (r.n, r.avg_probability, r.is_open) for r in rows}


@pytest.fixture
def windows(spark, tmp_path):
    return SightingWindows(spark, str(tmp_path / "windows"), lambda batch: batch.select(
        "event_ts", F.lit("bay").alias("locationname"), F.lit("ferry").alias("predictionlabel"), F.lit(50.0).alias("probability")),
        timedelta(hours=2))


def batch(spark, *minutes):
    """Made-up sightings: (minute of capture, minute of arrival) since 2026-01-01."""
    start = pd.Timestamp("2026-01-01", tz="UTC")
    table = pa.table({name: pa.array([start + timedelta(minutes=m[i]) for m in minutes], pa.timestamp("us", "UTC"))
                      for i, name in enumerate(("event_ts", "ingest_ts"))})
    return spark.createDataFrame(table)


def hours(found):
    return {key[0].hour + 24 * (key[0].day - 1): (n, is_open) for key, (n, _, is_open) in as_dict(found).items()}


def test_windows_close_once_and_batches_can_be_repeated(spark, windows):
    assert hours(windows.read()) == {}
    windows.process(batch(spark, (10, 11), (70, 71), (3000, 72)), 0)
    assert hours(windows.read()) == {0: (1, True), 1: (1, True), 50: (1, True)}
    for _ in range(2):
        windows.process(batch(spark, (59, 179), (71, 180)), 1)
        assert hours(windows.read()) == {0: (2, False), 1: (2, True), 50: (1, True)}
    windows.process(batch(spark, (240, 241)), 2)
    assert hours(windows.read()) == {0: (2, False), 1: (2, False), 4: (1, True), 50: (1, True)}
    closed = spark.read.parquet(f"{windows.out}/closed").where("batch_id = 2")
    assert [r.n for r in closed.collect()] == [2]  # the window that batch 1 closed isn't written again
    windows.process(batch(spark, (5, 6)), 3)  # hours out of order
    assert hours(windows.read())[0] == (3, False)


def test_a_batch_that_stopped_halfway_stays_unseen(spark, windows, monkeypatch):
    windows.process(batch(spark, (10, 11)), 0)

    def stop(rows, batch_id):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(windows.open, "replace", stop)
        with pytest.raises(RuntimeError):
            windows.process(batch(spark, (20, 400)), 1)
    assert hours(windows.read()) == {0: (1, True)}
    windows.process(batch(spark, (20, 400)), 1)
    assert hours(windows.read()) == {0: (2, False)}
