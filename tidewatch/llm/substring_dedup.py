"""Removing passages that already stand elsewhere in the corpus, byte by byte.

A byte goes when it lies in a string of LENGTH bytes that also starts earlier: in a
document with a smaller id, or further up in the same one. Every such string, a
*window*, is named by the smallest hash of the short strings inside it, so equal
windows have equal names wherever they are. Neighbouring windows mostly share
a name and travel as one *stretch*. Only stretches whose name turns up again are
compared: equal ones as a whole, others window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import documents, filled, staged
from tidewatch.llm.word_hashes import mixed, seeds

LENGTH = 100
#: Bytes of the short strings that name a window, and how many a window holds.
GRAM = 32
GRAMS = LENGTH - GRAM + 1

#: Names with more different stretches than this are compared as rows, which Spark aggregates before
#: it shuffles; the others in groups of about GROUP stretches, which takes far less room.
COMMON = 1000
GROUP = 20_000

_BYTES = seeds(256, start=5000)
_FACTOR = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all short strings and of all windows of a text of at least LENGTH bytes."""
    by_width = {1: _BYTES[data]}
    for width in (1, 2, 4, 8, 16, 32):
        half = by_width[width]
        by_width[2 * width] = half[:-width] * _power(width) + half[width:]
    n = len(data) - LENGTH + 1
    windows = by_width[64][:n] * _power(36) + by_width[32][64: 64 + n] * _power(4) + by_width[4][96: 96 + n]
    return mixed(by_width[GRAM]), mixed(windows)


def names(grams: np.ndarray) -> np.ndarray:
    """The smallest of each GRAMS neighbouring values."""
    least, width = grams, 1
    while 2 * width <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = GRAMS - width
    return np.minimum(least[: len(least) - rest], least[rest:])


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name, digest, first window and number of windows of each stretch of a text."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    grams, windows = hashes(data)
    named = names(grams)
    starts = np.flatnonzero(np.concatenate(([True], named[1:] != named[:-1])))
    sizes = np.diff([*starts, len(named)])
    if (sizes > GRAMS).any():  # a text that repeats itself; its stretches are cut, so that two windows cover one
        parts = -(-sizes // GRAMS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + within * GRAMS
        sizes = np.diff([*starts, len(named)])
    digest = mixed(windows[starts] * np.uint64(3) + mixed(windows[starts + sizes - 1] + sizes.astype(np.uint64)))
    return named[starts].view(np.int64), digest.view(np.int64), starts, sizes


def _array(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _all_stretches(docs: DataFrame) -> DataFrame:
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for first in range(0, len(table), 500):
                part = table.slice(first, 500)
                found = [stretches(_array(text)) for text in part["text"]]
                owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                name, digest, start, size = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owner)), pa.array(name), pa.array(digest),
                     pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))],
                    ["doc_id", "name", "digest", "start", "size"])

    return docs.mapInArrow(run, "doc_id bigint, name bigint, digest bigint, start int, size int")


def _windows(docs: DataFrame) -> DataFrame:
    """Every window of the listed stretches of each document: name, window hash, doc_id and start."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row in range(len(table)):
                listed = table["listed"][row].values
                name, start, size = (listed.field(c).to_numpy() for c in ("name", "start", "size"))
                at = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                _, windows = hashes(_array(table["text"][row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(name, size)), pa.array(windows[at].view(np.int64)),
                     table["doc_id"].take(pa.array(np.full(len(at), row))), pa.array(at.astype(np.int32))],
                    ["name", "window", "doc_id", "start"])

    return docs.mapInArrow(run, "name bigint, window bigint, doc_id bigint, start int")


def _pieces(docs: DataFrame) -> DataFrame:
    """The text of the listed stretches of each document: name, doc_id, start, size and bytes."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row in range(len(table)):
                listed, text = table["listed"][row].values, table["text"][row].as_buffer().to_pybytes()
                start, size = (listed.field(c) for c in ("start", "size"))
                pieces = [text[a: a + n + LENGTH - 1] for a, n in zip(start.to_pylist(), size.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [listed.field("name"), table["doc_id"].take(pa.array(np.full(len(pieces), row))), start, size,
                     pa.array(pieces, pa.binary())], ["name", "doc_id", "start", "size", "piece"])

    return docs.mapInArrow(run, "name bigint, doc_id bigint, start int, size int, piece binary")


def _later_windows(table: pa.Table) -> pa.Table:
    """The windows of a group of pieces that stand earlier in another piece of the same name."""
    name, doc, start, size = (table[c].to_numpy() for c in ("name", "doc_id", "start", "size"))
    _, windows = hashes(np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8))
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    lengths = size + LENGTH - 1
    windows = windows[np.repeat(np.cumsum(lengths) - lengths, size) + within]
    doc, at = np.repeat(doc, size), np.repeat(start, size) + within
    key = mixed(windows ^ mixed(np.repeat(name, size).view(np.uint64)))
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    runs = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    first = np.repeat(runs, np.diff([*runs, len(key)]))
    later = (doc != doc[first]) | (at != at[first])
    return pa.table({"doc_id": doc[later], "start": at[later].astype(np.int32)})


def _listed(docs: DataFrame, first: DataFrame) -> DataFrame:
    """The documents that hold some of the stretches, with a list of them."""
    listed = (first.select("first.doc_id", F.struct("name", "first.start", "size").alias("one"))
              .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list("one").alias("listed")))
    # Where texts share an id, a stretch of a longer one may lie past the end of another.
    inside = F.filter("listed", lambda one: one["start"] + one["size"] + (LENGTH - 1) <= F.octet_length("text"))
    return (docs.join(listed, F.col("doc_id") == F.col("__id")).select("doc_id", "text", inside.alias("listed"))
            .where(F.size("listed") > 0))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, start and size of runs of windows that also stand in an earlier document."""
    every = _all_stretches(docs)
    again = staged(every.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "repeated-names")
    found = staged(every.join(again, "name"), "repeated-stretches")
    place = F.struct("doc_id", "start")
    # Written out, so that a passage with very many copies is a skewed join key, which Spark splits.
    first = staged(found.groupBy("name", "digest").agg(F.min(place).alias("first"), F.first("size").alias("size")), "first-stretches")
    copies = found.join(first.drop("size"), ["name", "digest"]).where(place != F.col("first")).select("doc_id", "start", "size")

    several = first.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    varied = staged(first.join(several, "name"), "varied-stretches")
    rare, common = varied.where(F.col("n") <= COMMON), varied.where(F.col("n") > COMMON)
    groups = rare.count() // GROUP + 1
    later = (_pieces(_listed(docs, rare)).groupBy(F.pmod(F.xxhash64("name"), F.lit(groups)))
             .applyInArrow(_later_windows, "doc_id bigint, start int"))

    windows = staged(_windows(_listed(docs, common)), "common-windows")
    earliest = staged(windows.groupBy("name", "window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "first-windows")
    also = windows.join(earliest, ["name", "window"]).where(place != F.col("first")).select("doc_id", "start")
    return copies.unionByName(later.unionByName(also).withColumn("size", F.lit(1)))


def removed_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which bytes lie in the given runs of windows, or in windows that repeat within the text.

    Runs past the end of the text, which belong to a longer one with the same id, are cut off.
    """
    steps = np.zeros(len(data) + 1, np.int64)
    if len(data) >= LENGTH:
        _, windows = hashes(data)
        _, first = np.unique(windows, return_index=True)
        repeats = np.ones(len(windows), bool)
        repeats[first] = False
        own = np.flatnonzero(repeats)
        starts, sizes = np.concatenate((starts, own)), np.concatenate((sizes, np.ones(len(own), np.int64)))
        np.add.at(steps, np.minimum(starts, len(data)), 1)
        np.add.at(steps, np.minimum(starts + sizes + LENGTH - 1, len(data)), -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """Take repeated passages out of ``docs`` (whole-number doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and the
    bytes that are left, one row per input row. Null counts as the empty text, and texts of
    under LENGTH bytes stay whole. Rows that share an id count as versions of one
    document: what repeats in one of them is removed at the same place in all; no rows give no rows; other columns are left out. Strings are
    told apart by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), filled("text").alias("text"))
    runs = repeated_windows(texts).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list(F.struct("start", "size")).alias("runs"))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = []
            for text, found in zip(table["text"], table["runs"]):
                data = _array(text)
                start, size = (found.values.field(c).to_numpy().astype(np.int64) if found.is_valid else np.zeros(0, np.int64)
                               for c in ("start", "size"))
                gone = removed_bytes(data, start, size)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"], *map(pa.array, zip(*rows) if rows else ([],) * 4, types)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(runs, F.col("doc_id") == F.col("__id"), "left").select("doc_id", "text", "runs")
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure what removing repeated passages leaves of all documents."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
