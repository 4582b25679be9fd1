"""Tables written by the sinks."""

import random

from tidewatch.operators import sinks


def test_copies_of_a_photo_take_the_room_of_one(spark, tmp_path):
    draw = random.Random(1)
    photos = [(i, bytearray(draw.randbytes(400_000))) for i in range(4)]  # made-up bytes that don't compress
    alerts = spark.createDataFrame(photos, "day int, contents binary").coalesce(1).selectExpr(
        "day", "contents", "explode(sequence(1, 10)) AS alert")
    sinks.write_batch(alerts, f"{tmp_path}/batches", 0)
    sinks.write_partitions(alerts.selectExpr("1 AS one", "*"), f"{tmp_path}/days", ["one"])
    for table in ("batches", "days"):
        assert spark.read.parquet(f"{tmp_path}/{table}").distinct().count() == 40
        assert sum(f.stat().st_size for f in (tmp_path / table).rglob("*.parquet")) < 4_000_000
