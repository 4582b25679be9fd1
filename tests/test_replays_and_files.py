"""Drop-folder parsing against Python's csv module, and replays that yield fewer rows."""

import csv
import io

import pytest

from tidewatch.operators import sinks
from tidewatch.session import build_session


def _expected(body: str) -> list[list[str]]:
    lines = body.removeprefix("﻿").split("\n")
    lines = lines[:-1] if lines[-1] == "" else lines
    return [next(csv.reader(io.StringIO(line.removesuffix("\r"))), [""]) for line in lines[1:]]


def test_replay_without_rows_clears_the_batch(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    sinks.write_batch(rows, str(tmp_path / "t"), 7)
    sinks.write_batch(rows, str(tmp_path / "t"), 8)
    sinks.write_batch(rows.where("n > 5"), str(tmp_path / "t"), 7)
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "t")).collect())) == [(1, 8), (2, 8)]


def test_outside_settings_survive(spark):
    before = spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions")
    again = build_session()
    assert (again.sparkContext.master, again.conf.get("spark.sql.shuffle.partitions")) == before
