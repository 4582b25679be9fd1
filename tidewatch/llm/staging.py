"""Reading corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import fresh_dir
from tidewatch.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table of a table folder."""
    return read_table(spark, tables_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return a reader of it.

    This ends the lineage: losing an executor later re-reads files instead of
    repeating the work. The folder stays until the operator of the shared
    storage expires it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filled(text: Column | str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
