"""Streams whose photos arrive late, against plain Python, for several cuts into batches and stops."""

from datetime import datetime, timedelta, timezone

import field
import pytest

from tidewatch.operators import sinks
from tidewatch.schemas import TOPIC_MESSAGE
from tidewatch.streaming import late_photos

WAIT = timedelta(hours=24)


def recovered(folder, wait=WAIT):
    photos, rows = field.photos(folder), {}
    for m in field.messages(folder).itertuples():
        stored, reason, label, probability = photos.get(m.source_file, (None,) * 4)
        if stored is None or stored > m.ingest_ts + wait:
            rows[m.msg_offset] = (m.camera_id, "expired", None, None, None, None, None)
        else:
            rows[m.msg_offset] = (m.camera_id, "direct" if stored <= m.ingest_ts else "recovered",
                                  max(stored, m.ingest_ts).timestamp(), field.route(reason, label), label, probability, reason)
    return rows


def outcomes(df):
    rows = df.collect()
    found = {r.msg_offset: (r.camera_id, r.outcome, r.ready_at and r.ready_at.timestamp(), r.route, r.label, r.probability, r.reason)
             for r in rows}
    assert len(found) == len(rows)
    return found


def topic(spark, folder, path, parts):
    """The messages as files of a landing folder, dealt out of order."""
    rows = spark.read.parquet(f"{folder}/field_messages.parquet").select(*TOPIC_MESSAGE.names)
    for k in parts:
        rows.where(f"pmod(xxhash64(msg_offset), 3) = {k}").coalesce(1).write.mode("append").parquet(path)


def test_held_messages_over_batches_and_a_restart(spark, sf001, tmp_path):
    want, out, landing = recovered(sf001), str(tmp_path / "out"), str(tmp_path / "topic")
    assert {row[1] for row in want.values()} == {"direct", "recovered", "expired"}
    topic(spark, sf001, landing, [2, 0])
    options = {"output_dir": out, "topic_folder": landing, "max_files_per_trigger": 1}
    first = outcomes(late_photos.late_image_recovery(spark, sf001, **options))
    assert 0 < len(first) < len(want) and first.items() <= want.items()
    topic(spark, sf001, landing, [1])
    assert outcomes(late_photos.late_image_recovery(spark, sf001, **options)) == want
    expired = spark.read.parquet(f"{out}/expired", ).count() + spark.read.parquet(f"{out}/closing/expired").count()
    assert expired == sum(row[1] == "expired" for row in want.values())


def test_held_messages_on_odd_rows(spark, odd):
    assert outcomes(late_photos.late_image_recovery(spark, odd)) == recovered(odd)


STOP, RESTART = datetime(2026, 5, 21, 12, tzinfo=timezone.utc), datetime(2026, 5, 22, tzinfo=timezone.utc)


def processed(folder, stop=STOP, restart=RESTART):
    photos, rows = field.photos(folder), {}
    for m in field.messages(folder).itertuples():
        at = restart if stop <= m.ingest_ts < restart else m.ingest_ts
        stored, reason, label, probability = photos.get(m.source_file, (None,) * 4)
        if stored is not None and stored <= at:
            rows[m.msg_offset] = (m.camera_id, at.timestamp(), field.route(reason, label), label, probability, reason)
    return rows


def judged(df):
    rows = df.collect()
    found = {r.msg_offset: (r.camera_id, r.processed_at.timestamp(), r.route, r.label, r.probability, r.reason) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("table,restart", [("sf0.01", RESTART), ("odd", STOP)])
def test_stop_and_restart(spark, data_root, table, restart):
    folder = f"{data_root}/{table}"
    found = judged(late_photos.detection_stream_restart(spark, folder, restart=restart, max_files_per_trigger=1))
    assert found == processed(folder, restart=restart)


@pytest.mark.parametrize("broken_write", [1, 4, 6])
def test_crash_between_two_writes(spark, sf001, tmp_path, monkeypatch, broken_write):
    """The run dies at one of a batch's writes and is started again with the same folder."""
    out, write, count = str(tmp_path), sinks.write_batch, [0]

    def failing(*args):
        count[0] += 1
        if count[0] == broken_write:
            raise OSError("storage is gone")
        write(*args)

    monkeypatch.setattr(sinks, "write_batch", failing)
    process = late_photos.detect_by_store_of_the_time(
        late_photos.Detection(late_photos.FieldTables(spark, sf001)), out, STOP, RESTART)
    landing = str(tmp_path / "topic")
    topic(spark, sf001, landing, [0, 1, 2])

    def run():
        events = late_photos.topic_folder_stream(spark, landing, max_files_per_trigger=2)
        late_photos.await_bounded(late_photos._started(events, process, out))

    with pytest.raises(Exception, match="storage is gone"):
        run()
    run()
    assert judged(late_photos.CommitLog(spark, out).committed(f"{out}/processed")) == processed(sf001)
