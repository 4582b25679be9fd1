"""Web archives (WARC 1.1): writing pages as records, and a Spark data source that reads them.

Records are written by Spark's own text writer, so they go wherever Spark can
write. The reader is a Python data source named ``warc``. It deals whole files to
tasks, parses the header of each record first, and passes over the payload of
records that the query's filters or the ``payload`` option leave out.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from tidewatch.llm.staging import filled, staged
from tidewatch.session import fresh_dir
from tidewatch.sources.photo_folder import open_folder
from tidewatch.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BLANK = "\r\n\r\n"

#: Columns taken from header fields, which filters can reach before a payload is read.
FIELDS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
          "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_length bigint, payload binary"

#: Small files are read together up to about this many bytes.
TASK_BYTES = 128 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    digest = F.sha1(payload)
    letters = []
    for start in range(1, 41, 5):  # five hex digits make four letters
        bits = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(bits, by).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for by in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped WARC files in a new folder.

    Of pages with equal html of at least ``least_revisit_bytes``, the one with the
    smallest id is stored as a response; the others become revisits that refer to
    it and carry no payload. Null html is an empty payload, a null url is left out,
    and pages without an id share one empty record id.
    """
    payload = filled("html").cast("binary")
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("payload"),
                        base32_sha1(payload).alias("digest"))
    # Written out, so that a page with very many copies is a skewed join key, which Spark splits.
    first = staged(rows.groupBy("digest").agg(F.min("page_id").alias("first")), "first-pages")
    size = F.octet_length("payload")
    again = F.coalesce((F.col("page_id") != F.col("first")) & (size >= least_revisit_bytes), F.lit(False))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.format_string("WARC-Record-ID: <urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("X-Payload-Length: "), size.cast("string")), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(size).cast("string")))
    record = F.concat(header, F.lit(BLANK), F.when(again, "").otherwise(F.col("payload").cast("string")))
    rows.join(first, "digest").select(record.alias("value")).write.option("lineSep", BLANK).text(path, compression="gzip")


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads the files below ``path``; filters on header columns are applied before payloads are read."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            values = {one.value} if isinstance(one, EqualTo) else set(one.value) if isinstance(one, In) else None
            if values is not None and len(one.attribute) == 1 and one.attribute[0] in FIELDS:
                name = one.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[_Files]:
        store, root = open_folder(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        runs, room = [], 0
        for info in sorted(found, key=lambda info: info.path):
            if info.type != fs.FileType.File or info.base_name.startswith(("_", ".")):
                continue
            if room < info.size or not runs:
                runs.append(_Files([]))
                room = TASK_BYTES
            runs[-1].paths.append(info.path)
            room -= info.size
        return runs

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        if partition is None or not partition.paths:
            return
        store, _ = open_folder(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_stream(path), 1 << 20) as file:
                for row in self._records(file):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if len(rows) >= 4096 or size >= 8 << 20:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * len(FIELDS) + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          [*FIELDS, "payload_length", "payload"])

    def _records(self, file: io.BufferedReader) -> Iterator[tuple]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines after a record
            fields = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            length = int(fields.get("content-length", 0))
            values = {column: fields.get(field) for column, field in FIELDS.items()}
            keep = all(values[name] in wanted for name, wanted in self.wanted.items())
            payload, left = None, length
            if keep and self.with_payload:
                payload = file.read(length)
                left -= len(payload)
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(BLANK.encode())[2]  # what follows the HTTP header
            while left and (skipped := len(file.read(min(left, 1 << 20)))):
                left -= skipped
            if left:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut short: {left} of {length} bytes are missing")
            if keep:
                full = fields.get("x-payload-length", fields.get("content-length"))
                yield (*values.values(), int(full) if full else None, payload)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``, after ``register``.

    Option ``payload``: "false" leaves the payload column null and skips the bytes.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with its filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive that ``write_archive`` made, with their payloads measured.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to. Length and digest come from the bytes
    that were read; a revisit has those of the response it refers to, or null if that holds another
    payload than the revisit names.
    """
    register(spark)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record_id}, '<urn:page:(.*)>', 1) AS BIGINT)")

    records = staged(spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"), page("refers_to").alias("refers_to"), "record_type",
        F.substring_index("payload_digest", ":", -1).alias("named_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")), "archive-records")
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    # Written out and joined as they are, so that a page with very many revisits is a skewed key, which Spark splits.
    originals = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("named_digest"),
                                 "payload_digest", "payload_bytes").distinct()
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest").join(originals, ["refers_to", "named_digest"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(revisits.select(columns))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archive back and list its records."""
    path = fresh_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return stored_payloads(spark, path)
