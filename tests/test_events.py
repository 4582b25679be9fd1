"""Event parsing, cleaning and copy handling against plain Python."""

import re
import unicodedata
from datetime import datetime, timezone

import pandas as pd

import plain
from tidewatch.plans import events

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def py_event_ts(text):
    if text is None or not ISO.match(text):
        return None
    value = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "Z"
    value = value.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", value)
    if frac and len(frac.group(1)) > 6:
        value = value.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        return datetime.fromisoformat(value).astimezone(timezone.utc)
    except ValueError:
        return None


def py_coord(text, limit):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return v if abs(v) <= limit else None


def test_event_time_parse(spark, odd):
    got = events.event_time_parse(spark, odd).toPandas().set_index("msg_offset")
    raw = plain.read(odd, "camera_events").set_index("msg_offset")
    for offset, rec in raw.iterrows():
        want = py_event_ts(rec.timestamp)
        have = got.loc[offset].event_ts
        if want is None:
            assert pd.isna(have), rec.timestamp
        else:
            have = pd.Timestamp(have).tz_localize("UTC") if pd.Timestamp(have).tzinfo is None else pd.Timestamp(have)
            assert have == pd.Timestamp(want), rec.timestamp


def test_geo_point_parse(spark, odd):
    got = events.geo_point_parse(spark, odd).toPandas().set_index("msg_offset")
    raw = plain.read(odd, "camera_events").set_index("msg_offset")
    for offset, rec in raw.iterrows():
        lat, lon = py_coord(rec.latitude, 90), py_coord(rec.longitude, 180)
        row = got.loc[offset]
        assert (None if pd.isna(row.lat) else row.lat) == lat, rec.latitude
        assert (None if pd.isna(row.lon) else row.lon) == lon, rec.longitude
        assert (row.point is None) == (lat is None or lon is None)


def test_text_normalization(spark, odd):
    got = events.event_text_normalization(spark, odd).toPandas().set_index("msg_offset")
    raw = plain.read(odd, "camera_events").set_index("msg_offset")

    def clean(v):
        if v is None:
            return None
        c = unicodedata.normalize("NFC", " ".join(v.split()))
        return c or None

    for offset, rec in raw.iterrows():
        row = got.loc[offset]
        assert row.location == clean(rec.location)
        assert row.location_key == (None if clean(rec.location) is None else clean(rec.location).lower())
        assert row.camera_id == clean(rec.camera_id)


def test_copies_and_dedup(spark, odd):
    raw = plain.read(odd, "camera_events")
    key = ["msg_key", "camera_id", "location", "latitude", "longitude", "timestamp", "source_file"]
    filled = raw.assign(**{k: raw[k].fillna("<null>") for k in key})
    groups = filled.groupby(key, dropna=False).agg(first=("msg_offset", "min"), copies=("msg_offset", "size"))
    got = events.redelivered_events(spark, odd).toPandas()
    want = groups[groups.copies >= 2]
    assert sorted(got.first_offset) == sorted(want["first"])
    assert dict(zip(got.first_offset, got.copies)) == dict(zip(want["first"], want.copies))
    dedup = events.dedup_events(spark, odd).toPandas()
    assert sorted(dedup.msg_offset) == sorted(groups["first"])


def test_validation_reasons(spark, odd):
    got = events.event_validation(spark, odd).toPandas()
    raw = plain.read(odd, "camera_events").set_index("msg_offset")
    want = set()
    for offset, rec in raw.iterrows():
        for f in ["camera_id", "location", "latitude", "longitude", "timestamp", "source_file"]:
            if rec[f] is None or rec[f] == "":
                want.add((offset, "missing_field", f))
        if rec.latitude not in (None, "") and py_coord(rec.latitude, 90) is None:
            want.add((offset, "bad_latitude", "latitude"))
        if rec.longitude not in (None, "") and py_coord(rec.longitude, 180) is None:
            want.add((offset, "bad_longitude", "longitude"))
        if rec.timestamp not in (None, "") and py_event_ts(rec.timestamp) is None:
            want.add((offset, "bad_timestamp", "timestamp"))
    assert set(zip(got.msg_offset, got.check, got.field)) == want


def test_camera_location_variants(spark, odd):
    from tidewatch.functions.text import fold_value

    got = events.camera_location_variants(spark, odd).toPandas().set_index("camera_id")
    raw = plain.read(odd, "camera_events")
    raw = raw[raw.camera_id.fillna("") != ""]
    want = {}
    for cam, grp in raw.groupby("camera_id"):
        texts = grp.location.dropna()
        keys = {fold_value(v) for v in texts} - {None}
        points = {(py_coord(a, 90), py_coord(b, 180)) for a, b in zip(grp.latitude, grp.longitude)}
        points = {p for p in points if None not in p}
        if texts.nunique() > 1 or len(keys) > 1 or len(points) > 1:
            want[cam] = (texts.nunique(), len(keys), len(points))
    assert set(got.index) == set(want)
    for cam, counts in want.items():
        assert tuple(got.loc[cam][["n_locations", "n_location_keys", "n_points"]]) == counts
