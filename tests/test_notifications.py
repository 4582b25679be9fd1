"""Spaced alerts and binary topic messages against plain Python."""

import struct
from collections import defaultdict
from datetime import timedelta

import plain
import pytest
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.plans import detection, notifications


def one_by_one(alerts, quiet):
    """offset -> alerts held back after it, for (camera, time, offset) rows."""
    by_camera, held = defaultdict(list), {}
    for camera, at, offset in alerts:
        by_camera[camera].append((at, offset))
    for rows in by_camera.values():
        last = None
        for at, offset in sorted(rows):
            if last is None or at - last[0] >= quiet:
                last, held[offset] = (at, offset), 0
            else:
                held[last[1]] += 1
    return held


@pytest.mark.parametrize("minutes", [0, 15, 3000])
def test_notifications_of_the_tables(spark, data_root, minutes):
    folder, quiet = f"{data_root}/{'odd' if minutes else 'sf0.01'}", timedelta(minutes=minutes)
    events = plain.read(folder, "camera_events").set_index("msg_offset")
    alerts = plain.detections(folder).query("route == 'alert'").msg_offset
    rows = [(events.camera_id[o] or "", events.ingest_ts[o], o) for o in alerts]
    found = notifications.alert_notifications(spark, folder, quiet).collect()
    assert {r.msg_offset: r.held_back for r in found} == one_by_one(rows, quiet)
    assert len(found) + sum(r.held_back for r in found) == len(rows)
    assert all(r.camera_id == (events.camera_id[r.msg_offset] or "") and r.caption.startswith("This speedboat has") for r in found)


def test_busy_camera_with_ties(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(notifications, "PIECE_MICROS", 50)
    rows = [("busy", 7 * (i // 3) % 1001, i) for i in range(900)] + [("", 5, 1000)]
    alerts = spark.createDataFrame(rows, "camera string, at long, msg_offset long")
    for quiet in (0, 10, 49, 120):
        found = notifications.spaced(alerts, timedelta(microseconds=quiet), f"{tmp_path}/{quiet}").collect()
        assert {r.msg_offset: r.held_back for r in found} == one_by_one(rows, quiet)


def decoded(value):
    """The fields of one message, read byte by byte."""
    assert value[:5] == b"\x00\x00\x00\x00\x01"
    at, fields = 5, []
    for _ in range(4):
        size, shift = 0, 0
        while True:
            size |= (value[at] & 0x7F) << shift
            shift, at = shift + 7, at + 1
            if not value[at - 1] & 0x80:
                break
        fields.append(value[at: at + size // 2].decode())
        at += size // 2
    assert at + 4 == len(value)
    return (*fields, struct.unpack("<f", value[at:])[0])


def test_tracking_messages_decode_to_the_outbox(spark, odd):
    sent = {r.msg_offset: (r.key, decoded(bytes(r.value))) for r in notifications.tracking_topic_messages(spark, odd).collect()}
    assert sent == {r.msg_offset: (r.key, (r.locationname, r.latitudelongitude, r.timestamp, r.predictionlabel, r.probability))
                    for r in detection.tracking_outbox(spark, odd).collect()}


def test_avro_values(spark):
    numbers = [0.0, 1.0, 99.99999, 100.0, 0.1, 1e-45, 1.1754942e-38, 1.1754944e-38, 3.4028235e38, 63.999996, 64.0, 0.99999994]
    rows = spark.createDataFrame([(n,) for n in numbers], "n float")
    assert [bytes(r[0]) for r in rows.select(avro.float32(F.col("n"))).collect()] == [struct.pack("<f", n) for n in numbers]
    texts = spark.createDataFrame([("Mar",), (None,), ("é" * 40,), ("x" * 9000,)], "t string")
    found = [bytes(r[0]) for r in texts.select(avro.string(F.col("t"))).collect()]
    assert found == [b"\x06Mar", b"\x00", b"\xa0\x01" + "é".encode() * 40, b"\xd0\x8c\x01" + b"x" * 9000]
