"""Drop-folder jobs: ingest CSV files, judge them, and run detection on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import sinks
from tidewatch.operators.detection import Detection
from tidewatch.plans.detection import publish_detections
from tidewatch.session import fresh_dir
from tidewatch.sources import spool as SP
from tidewatch.sources.tables import Tables


# SQL stating the same result, run by the tests in DuckDB (tables as views by name).
SPOOL_FILE_DISPOSITION_SQL = """
WITH f AS (
  SELECT file_name, ends_with(file_name, '.csv') AS is_csv,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM spool_files),
parts AS (SELECT file_name, is_csv, string_split(body, chr(10)) AS arr FROM f),
lines AS (SELECT file_name, is_csv,
                 CASE WHEN arr[-1] = '' THEN arr[1:len(arr) - 1] ELSE arr END AS arr FROM parts),
judged AS (
  SELECT file_name, is_csv,
         CASE WHEN is_csv THEN len(arr[2:]) ELSE 0 END AS n_rows,
         CASE WHEN is_csv THEN len(list_filter(arr[2:], lambda l:
              len(regexp_extract_all(',' || regexp_replace(l, chr(13) || '$', ''),
                                     ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)) <> 6)) ELSE 0 END AS n_bad
  FROM lines)
SELECT file_name, CAST(n_rows AS BIGINT) AS rows, CAST(n_bad AS BIGINT) AS bad_rows,
       CASE WHEN NOT is_csv THEN 'skipped' WHEN n_bad > 0 THEN 'error' ELSE 'finished' END AS status
FROM judged
"""


def archive_files(spool: DataFrame, judged: DataFrame, out: str) -> None:
    """Copy finished files to ``finished/`` and error files to ``error/``.

    The listing's own files are never removed here: a caller reading a real
    folder uses the streaming source's ``cleanSource`` for that.
    """
    files = spool.join(judged.select("file_name", "status"), on="file_name", how="inner")
    sinks.write_partitions(files.where(F.col("status").isin("finished", "error")), f"{out}/archive", ["status"])


def spool_file_disposition(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per file: data rows, malformed rows and finished / error / skipped."""
    spool = Tables(spark, tables_dir).spool_files
    out = output_dir or fresh_dir(spark, "spool-disposition")
    sinks.write_table(SP.dispositions(spool), f"{out}/disposition")
    judged = spark.read.parquet(f"{out}/disposition")
    archive_files(spool, judged, out)
    return judged


def spool_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the rows of good CSV files to the event topic table.

    Files with a malformed row yield nothing and go to the error archive;
    good files go to the finished archive.
    """
    spool = Tables(spark, tables_dir).spool_files
    out = output_dir or fresh_dir(spark, "spool-ingest")
    sinks.write_table(SP.accepted_rows(spool), f"{out}/topic")
    sinks.write_table(SP.dispositions(spool), f"{out}/disposition")
    archive_files(spool, spark.read.parquet(f"{out}/disposition"), out)
    return spark.read.parquet(f"{out}/topic")


def spool_detection_end_to_end(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drop folder to alerts and tracking documents in one job.

    Rows of good files are treated as messages (keyed by camera_id) and run
    through the same per-file verdicts as the topic job.
    """
    tables = Tables(spark, tables_dir)
    out = output_dir or fresh_dir(spark, "spool-detection")
    ingested = spool_ingest(spark, tables_dir, f"{out}/ingest")
    events = ingested.select(
        "file_name", "line_no",
        F.xxhash64("file_name", "line_no").alias("msg_offset"),
        F.col("key").alias("msg_key"), "camera_id", "location", "latitude", "longitude", "timestamp",
        "source_file")
    d = Detection(tables)
    sinks.write_table(d.classified(events), f"{out}/classified")
    classified = spark.read.parquet(f"{out}/classified")
    publish_detections(classified, tables.image_files, out, 0)
    return classified.select("file_name", "line_no", "camera_id", "route", "label", "probability", "reason")
