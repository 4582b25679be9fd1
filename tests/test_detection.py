"""The detection core against a plain-Python computation on the test tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import plain
from tidewatch.functions.scores import confidence_percent
from tidewatch.plans import detection


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("msg_offset").reset_index(drop=True)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_detection_batch_matches_plain_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = _sorted(detection.detection_batch(spark, folder).toPandas())
    want = _sorted(plain.detections(folder))
    assert len(got) == len(want)
    assert got.msg_offset.tolist() == want.msg_offset.tolist()
    assert got.route.tolist() == want.route.tolist()
    assert got.reason.fillna("").tolist() == want.reason.fillna("").tolist()
    assert got.label.fillna("").tolist() == want.label.fillna("").tolist()
    probs = got.probability.to_numpy(dtype=np.float64)
    ref = want.probability.astype(float).to_numpy()
    assert np.array_equal(np.isnan(probs), np.isnan(ref))
    assert np.array_equal(probs[~np.isnan(probs)].astype(np.float32), ref[~np.isnan(ref)].astype(np.float32))


def test_conservation_and_routes(spark, sf001):
    counts = detection.event_conservation(spark, sf001).collect()[0]
    assert counts.balanced
    ref = plain.detections(sf001)
    events = plain.read(sf001, "camera_events")
    assert counts.input == len(events)
    assert counts.dropped == len(events) - len(ref)
    assert counts.alerts == int((ref.route == "alert").sum())
    assert counts.tracked == int((ref.route == "track").sum())
    assert counts.rejected == int((ref.route == "reject").sum())
    sides = detection.route_detections(spark, sf001).groupBy("side").count().toPandas()
    assert dict(zip(sides.side, sides["count"])) == {
        "alert": counts.alerts, "track": counts.tracked}


def test_existence_filter_partitions_all_messages(spark, odd):
    kept = detection.filter_existing_images(spark, odd).select("msg_offset")
    missing = detection.missing_image_events(spark, odd).select("msg_offset")
    events = plain.read(odd, "camera_events")
    both = kept.union(missing).toPandas().msg_offset
    assert sorted(both) == sorted(events.msg_offset)


def test_captions_and_tracking_text(spark, sf001):
    captions = detection.alert_caption(spark, sf001).toPandas().set_index("msg_offset").caption
    events = plain.read(sf001, "camera_events").set_index("msg_offset")
    for offset, caption in captions.head(50).items():
        ev = events.loc[offset]
        assert caption == ("This speedboat has been detected by the camera installed in "
                           f"{ev.location or ''} at {ev.timestamp or ''}")
    docs = detection.tracking_documents(spark, sf001).toPandas().set_index("msg_offset")
    for offset, doc in docs.head(50).iterrows():
        ev = events.loc[offset]
        assert doc.latitudelongitude == f"{ev.latitude or ''},{ev.longitude or ''}"
        assert doc.locationname == (ev.location or "")


def test_photo_alert_carries_original_bytes(spark, sf001):
    alerts = detection.photo_alerts(spark, sf001).limit(20).toPandas()
    files = plain.read(sf001, "image_files").set_index("path")
    events = plain.read(sf001, "camera_events").set_index("msg_offset")
    for row in alerts.itertuples():
        assert row.message_type == "PHOTO"
        assert row.photo_message["photo"]["name"] == "speedboat"
        path = events.loc[row.msg_offset].source_file
        assert bytes(row.photo_message["photo"]["contents"]) == bytes(files.loc[path].content)


def test_confidence_is_32_bit(spark):
    row = spark.range(1).select(
        (F.array(F.lit(0.9).cast("float"), F.lit(0.1).cast("float"))).alias("scores")).select(
        confidence_percent(F.col("scores")).alias("p"))
    assert row.collect()[0].p == pytest.approx(90.0, abs=1e-5)
    assert str(row.schema["p"].dataType) == "FloatType()"
