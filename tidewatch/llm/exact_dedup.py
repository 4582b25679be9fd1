"""Exact de-duplication against a persistent index of text digests.

Texts are equal when they are identical after lower-casing A-Z. The index is a
table bucketed and sorted by digest, so that a new batch meets it in a
sort-merge join that doesn't move the index.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.staging import documents, filled, staged
from tidewatch.session import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Batches in which a table is added to the index.
BATCHES = 3


def folded(text: Column | str) -> Column:
    """The text with A-Z in lower case and all else as it is; null is empty."""
    plain = filled(text)
    only_ascii = F.octet_length(plain) == F.char_length(plain)
    return F.when(only_ascii, F.lower(plain)).otherwise(F.translate(plain, UPPER, UPPER.lower()))


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the folded text in UTF-8, in lower-case hex."""
    return F.sha2(folded(text).cast("binary"), 256)


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the row that stays.

    ``table`` names the index in the catalog and ``path`` its shared folder;
    with both unset a new index starts empty. Choose ``buckets`` so that one
    bucket's digests (about 70 bytes each) fit a task.
    """

    def __init__(self, spark: SparkSession, table: str | None = None, path: str | None = None,
                 buckets: int = 32):
        self.spark = spark
        self.table = table or f"text_digests_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets
        path = path or fresh_dir(spark, self.table)
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT)
                      USING parquet LOCATION '{path}'
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS""")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> DataFrame:
        """Register a batch and return (digest, keep_id, group_size) for each of its texts.

        ``rows`` has ``digest`` and a whole-number ``doc_id``. A text that the
        index knows keeps its earlier row; of a new text, the row with the
        largest id stays (null only if all its ids are null). ``group_size``
        counts the rows of this batch.
        """
        groups = staged(rows.groupBy("digest").agg(
            F.max(F.col("doc_id").cast("bigint")).alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        added = staged(new, "digest-new")
        known = groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        decided = staged(added.select("digest", "group_size", "keep_id").unionByName(known), "digest-decided")
        # A bucket's rows go to one task, however many tasks there are, so a batch adds at most one file to each bucket.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (added.select("digest", "keep_id").repartitionByRange(self.buckets, bucket)
         .write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        return decided


def _added_in_batches(rows: DataFrame, index: DigestIndex, batches: int) -> DataFrame:
    """(digest, keep_id, group_size) of all ``rows``, added by falling ranges of doc_id.

    The largest ids come first, so the row that the index keeps of a new text is
    the one with the largest id of all. Rows without an id come last.
    """
    number = F.col("doc_id").cast("bigint")
    cuts = rows.select(number.cast("double").alias("id")).approxQuantile("id", [k / batches for k in range(1, batches)], 0.01)
    # The number of cuts above an id; null counts as below all of them.
    batch = sum((F.coalesce(number < int(cut), F.lit(True)).cast("int") for cut in set(cuts)), F.lit(0))
    parts = [index.add(rows.where(batch == k)) for k in range(len(set(cuts)) + 1)]
    return staged(reduce(DataFrame.unionByName, parts).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")), "digest-totals")


def duplicate_groups(docs: DataFrame, index: DigestIndex | None = None, batches: int = BATCHES) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text) which row of its text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row. Null counts as the empty text; rows that repeat with the same id
    get the same answer; no rows give no rows. Other columns are ignored. The rows
    meet the index in ``batches``, which bounds what one of its joins handles.
    """
    rows = staged(docs.select("doc_id", text_digest(docs["text"]).alias("digest")), "digests")
    groups = _added_in_batches(rows, index or DigestIndex(docs.sparkSession), batches)
    # Both sides are plain scans: a text that fills much of the table is a skewed
    # join key, which adaptive execution splits.
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were.

    The row with the largest doc_id stays, and one of several rows that share
    both id and text. Rows meet the decisions by digest and id together, so a
    text with many copies is spread over all tasks.
    """
    # The rows' own columns travel in one struct, so that no name among them can clash.
    tagged = docs.select(F.struct(*docs.columns).alias("row"), docs["doc_id"], text_digest(docs["text"]).alias("text_sha256"))
    stays = duplicate_groups(docs, index).where("kept").select(
        F.col("text_sha256").alias("digest"), F.col("doc_id").alias("id")).distinct()
    kept = tagged.join(stays, (F.col("text_sha256") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    same = Window.partitionBy("text_sha256", "doc_id").orderBy("text_sha256")
    return kept.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return duplicate_groups(documents(spark, tables_dir))
