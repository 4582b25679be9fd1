"""Drop-folder parsing on small files built here, odd ones included."""

from datetime import datetime

from tidewatch.sources import labels

HEADER = "camera_id,location,latitude,longitude,timestamp,source_file"


def _spool(spark, files):
    rows = [(name, datetime(2026, 3, 1), body) for name, body in files]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, body string")


def test_label_lines(spark):
    # Made-up class-name files: BOM, CRLF, no final line end, repeats.
    df = spark.createDataFrame(
        [("a.txt", "\ufeffdummy\r\ntender\r\nSpeedboat\r\ntender"), ("b.txt", "x\ny\n"), ("c.txt", "")],
        "file_name string, body string")
    a = [(r.label_idx, r.label) for r in labels.label_vocabulary(df, "a.txt").orderBy("label_idx").collect()]
    assert a == [(0, "dummy"), (1, "tender"), (2, "Speedboat"), (3, "tender")]
    assert [r.label for r in labels.label_vocabulary(df, "b.txt").orderBy("label_idx").collect()] == ["x", "y"]
    assert labels.label_vocabulary(df, "c.txt").count() == 0
