"""Loading the camera tables from a folder of Parquet tables.

A folder holds one table per name (``camera_events``, ``image_files``,
``model_outputs``, ``spool_files``, ``label_files``) as ``<name>.parquet``.
Every job receives such a folder and reads only the columns it needs, so the
Parquet scan prunes columns and pushes filters down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("camera_events", "image_files", "model_outputs", "spool_files", "label_files")


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def camera_events(self) -> DataFrame:
        return self.read("camera_events")

    @property
    def image_files(self) -> DataFrame:
        return self.read("image_files")

    @property
    def model_outputs(self) -> DataFrame:
        return self.read("model_outputs")

    @property
    def spool_files(self) -> DataFrame:
        return self.read("spool_files")

    @property
    def label_files(self) -> DataFrame:
        return self.read("label_files")

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)


@dataclass(frozen=True)
class FieldTables(Tables):
    """The tables of a field deployment, with its own topic, photo store and model outputs."""

    @property
    def camera_events(self) -> DataFrame:
        return self.read("field_messages")

    @property
    def image_files(self) -> DataFrame:
        return self.read("field_photos")

    @property
    def model_outputs(self) -> DataFrame:
        return self.read("field_scores")
