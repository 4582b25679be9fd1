"""More queries against pandas computations."""

import numpy as np
import pandas as pd

import plain
from tidewatch.plans import events
from test_events import py_event_ts


def _timed(folder):
    ev = plain.read(folder, "camera_events")
    ev = ev[ev.camera_id.fillna("") != ""].copy()
    ev["event_ts"] = pd.to_datetime([py_event_ts(t) for t in ev.timestamp], utc=True)
    return ev[ev.event_ts.notna()]


def _utc(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_localize("UTC") if ts.tzinfo is None else ts


def test_silence_gaps(spark, sf001):
    ev = _timed(sf001)
    want = set()
    for cam, grp in ev.groupby("camera_id"):
        ts = sorted(set(grp.event_ts))
        for a, b in zip(ts, ts[1:]):
            if (b - a) > pd.Timedelta(hours=6):
                want.add((cam, a, b))
    got = events.camera_silence_gaps(spark, sf001).toPandas()
    assert {(r.camera_id, _utc(r.gap_start), _utc(r.gap_end)) for r in got.itertuples()} == want
    assert np.allclose(got.gap_hours, [(_utc(r.gap_end) - _utc(r.gap_start)).total_seconds() / 3600
                                       for r in got.itertuples()])


def test_uptime_hours(spark, odd):
    ev = _timed(odd)
    ev["day"] = ev.event_ts.dt.date
    ev["hour"] = ev.event_ts.dt.hour
    want = {(c, d): (g.hour.nunique(), len(g)) for (c, d), g in ev.groupby(["camera_id", "day"])}
    got = events.camera_uptime_hours(spark, odd).toPandas()
    assert {(r.camera_id, r.day): (r.active_hours, r.messages) for r in got.itertuples()} == want


def test_late_image_events_and_reject_summary(spark, sf001):
    from tidewatch.plans import detection

    ev = plain.read(sf001, "camera_events")
    files = plain.read(sf001, "image_files")[["path", "modified"]]
    joined = ev.merge(files, left_on="source_file", right_on="path")
    want = set(joined[joined.modified > joined.ingest_ts].msg_offset)
    got = detection.late_image_events(spark, sf001).toPandas()
    assert set(got.msg_offset) == want
    assert (got.lag_seconds > 0).all()
    det = plain.detections(sf001)
    rejects = det[det.route == "reject"].merge(ev[["msg_offset", "ingest_ts"]], on="msg_offset")
    summary = detection.reject_summary(spark, sf001).toPandas()
    assert summary.messages.sum() == len(rejects)
    assert dict(summary.groupby("reason").messages.sum()) == dict(rejects.groupby("reason").size())


def test_spool_end_to_end_uses_file_verdicts(spark, sf001):
    from tidewatch.plans import spool

    ingested = spool.spool_ingest(spark, sf001).toPandas()
    verdict = plain.verdicts(sf001)
    want = {}
    for r in ingested.itertuples():
        if r.source_file in verdict:
            reason, label, _ = verdict[r.source_file]
            route = "reject" if reason else ("alert" if label == "speedboat" else "track")
            want[(r.file_name, r.line_no)] = (route, label, reason)
    got = spool.spool_detection_end_to_end(spark, sf001).toPandas()
    assert {(r.file_name, r.line_no): (r.route, r.label, r.reason) for r in got.itertuples()} == want
