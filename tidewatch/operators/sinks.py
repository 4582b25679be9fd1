"""Idempotent table writes used by batch jobs and ``foreachBatch`` sinks.

Outboxes and reject tables are Parquet folders partitioned by ``batch_id``
(or by a date). Each write replaces only the partitions it produces
(dynamic partition overwrite), so replaying a batch or re-running a backfill
replaces its own output and never duplicates it.

They are packed with zstd. Many alerts carry the same photo, and unlike snappy, which looks back
64 kB, it finds a whole photo again in the row before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``path``.

    The rebalance hint lets AQE group rows by partition value into
    advisory-sized tasks (splitting a hot date, merging small ones), so each
    output partition gets a few right-sized files instead of one per task.
    """
    (df.hint("rebalance", *partition_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partition_by).parquet(path))


def replace_days(df: DataFrame, path: str, column: str, first: date | str, last: date | str) -> None:
    """Make the days ``first`` to ``last`` of a table hold exactly the rows of ``df``.

    The table is partitioned by the date ``column``. A day that had rows and
    has none any more gets an empty file in place of the old ones.
    """
    write_partitions(df, path, [column])
    in_range = F.col(column).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    stored = df.sparkSession.read.schema(df.schema).parquet(path).where(in_range).select(column).distinct()
    for row in stored.join(df.select(column).distinct(), column, "left_anti").collect():
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={row[column]}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id=<id>``, replacing a replay.

    A batch without rows leaves an empty file there, so a replay that yields
    nothing clears what the first try wrote, and the table can always be read.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/batch_id={int(batch_id)}")


def write_table(df: DataFrame, path: str) -> None:
    """Write (or fully replace) an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_to_kafka(df: DataFrame, bootstrap_servers: str, topic: str, key_col: str = "key") -> None:
    """Publish rows as JSON values keyed by ``key_col`` (needs the Spark Kafka
    connector on the classpath). Delivery is at least once: a replayed batch
    may publish again, so consumers de-duplicate on ``msg_offset``."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != key_col]))
    (df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
