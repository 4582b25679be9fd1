"""What was seen around alerts, against a comparison of all pairs in plain Python."""

import random
from datetime import timedelta

import field
import pytest
from test_events import py_coord, py_event_ts
from test_graph import _km

from tidewatch.plans import surroundings

COPY_KEY = ["msg_key", "camera_id", "location", "latitude", "longitude", "timestamp", "source_file"]


def all_pairs(sightings, reach, distance_km):
    """offset -> the other columns, for (offset, camera, microseconds, lat, lon, label, alert) rows."""
    found = {}
    for offset, camera, at, lat, lon, _, alert in sightings:
        if alert:
            near = [s for s in sightings if s[1] != camera and abs(s[2] - at) <= reach and _km((lat, lon), s[3:5]) <= distance_km]
            nearest = min(near, key=lambda s: (abs(s[2] - at), s[0]), default=None)
            found[offset] = (len(near), len({s[1] for s in near}), sum(s[6] for s in near),
                             *((nearest[0], nearest[5], (nearest[2] - at) / 1e6) if nearest else (None, None, None)))
    return found


def by_offset(rows):
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_alerts_of_the_tables(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    photos, sightings = field.photos(folder), []
    for e in field.messages(folder).sort_values("msg_offset").drop_duplicates(COPY_KEY).itertuples():
        at, lat, lon = py_event_ts(e.timestamp), py_coord(e.latitude, 90), py_coord(e.longitude, 180)
        if e.camera_id and e.source_file in photos and None not in (at, lat, lon):
            _, reason, label, _ = photos[e.source_file]
            if reason is None:
                micros = round(at.timestamp() * 1e6)
                sightings.append((e.msg_offset, e.camera_id, micros, lat, lon, label, int(label == "speedboat")))
    want = all_pairs(sightings, 7200 * 10**6, 50.0)
    assert any(w[0] for w in want.values())
    assert by_offset(surroundings.alert_surroundings(spark, folder).collect()) == want


SCHEMA = "msg_offset long, camera_id string, at long, lat double, lon double, label string, alert int"


@pytest.mark.parametrize("piece", [7, 1000])
def test_ties_moved_cameras_and_ends_of_pieces(spark, monkeypatch, piece):
    monkeypatch.setattr(surroundings, "PIECE_MICROS", piece)
    draw = random.Random(piece)
    # Points beside the date line, at a pole and far away; a third of all rows come from one camera.
    points = [(0.0, 179.9), (0.0, -179.9), (0.1, 180.0), (0.4, 179.9), (90.0, 0.0), (89.9, 120.0), (-0.0, 179.9)]
    rows = [(i, draw.choice(["busy", "a", "b", "c"]) if i % 3 else "busy", draw.randrange(-60, 60), *draw.choice(points),
             draw.choice(["x", "y"]), int(i % 4 == 0)) for i in range(400)]
    sightings = spark.createDataFrame(rows, SCHEMA)
    for reach in (0, 5, 20):
        found = surroundings.surroundings(sightings, timedelta(microseconds=reach), 50.0).collect()
        assert by_offset(found) == all_pairs(rows, reach, 50.0)


def test_lonely_alert_and_no_rows(spark):
    alone = spark.createDataFrame([(1, "a", 5, 1.0, 1.0, "x", 1), (2, "a", 5, 1.0, 1.0, "x", 0)], SCHEMA)
    assert by_offset(surroundings.surroundings(alone, timedelta(hours=2), 50.0).collect()) == {1: (0, 0, 0, None, None, None)}
    assert surroundings.surroundings(alone.limit(0), timedelta(hours=2), 50.0).isEmpty()


def test_a_crowd_of_cameras_is_asked_as_a_whole(spark, monkeypatch):
    draw, asked, answered = random.Random(4), [], surroundings._answered
    crowd = [(100 + i, f"c{i}", i, 10 + draw.random() / 500, 10 + draw.random() / 500, "x", 0) for i in range(300)]
    rows = crowd + [(i, "watch", i * 30, 10.2, 10.2, "y", 1) for i in range(10)]
    monkeypatch.setattr(surroundings, "_answered", lambda *given: asked.append(given[1].count()) or answered(*given))
    found = surroundings.surroundings(spark.createDataFrame(rows, SCHEMA), timedelta(microseconds=20), 50.0).collect()
    assert by_offset(found) == all_pairs(rows, 20, 50.0)
    assert asked[0] < 20 * 10  # not one question for each of 300 cameras
