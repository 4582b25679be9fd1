"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents and the gaps left in sequences are both sorted by size. In each round
the longest documents not yet placed are matched with the smallest gaps that
hold them; documents of one length take the gaps in the order of their rank, the
gaps shrink, and the next round follows. Lengths are whole numbers up to the
capacity, so a round works on classes, *so many documents of this length* and *so
many sequences with this gap*, and the whole plan stays a few thousand ranges of
ranks however many documents there are. Ranks, and the place of each document in
the plan, are found where the documents are.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.byte_bpe import TextEncoder
from tidewatch.llm.staging import documents, filled, staged

CAPACITY = 1024

#: Ends every document.
SEPARATOR_ID = 2

PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint, source_part int, part_rank bigint"


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as best fit needs.

    Returns ranges (length, first rank, first sequence, offset): from its first
    rank to that of the next range of its length, the piece of rank r goes to
    sequence ``first sequence + r - first rank``, at the offset. At most
    ``capacity`` lengths and gaps exist, which bounds the work and the result.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> (first sequence, how many)
    sizes: list[int] = []  # those of gaps that exist, sorted
    plan, used = [], 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        left, rank = counts[length], 0
        while left:
            place = bisect.bisect_left(sizes, length)
            if place < len(sizes):
                gap = sizes[place]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    sizes.pop(place)
            else:  # new sequences, filled with this length as far as it goes
                gap, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            taken = min(many, left)
            plan.append((length, rank, first, capacity - gap))
            for size, start, rest in ((gap - length, first, taken), (gap, first + taken, many - taken)):
                if rest and size:
                    if size not in gaps:
                        bisect.insort(sizes, size)
                    gaps[size].append((start, rest))
            rank, left = rank + taken, left - taken
    return plan


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int) -> DataFrame:
    """Encode every document, end it with the separator and cut it to at most ``capacity`` ids.

    Only a longer document is cut; its first piece takes the remainder. Each
    piece carries its rank among the pieces of its length in its partition.
    """
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(tokenizer_dir), TaskContext.get().partitionId()
        end, ranks = np.array([SEPARATOR_ID], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
        for table in tables:
            rows, owners = [], []
            for row, text in enumerate(table["text"]):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or min(total, capacity), total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[4 * a: 4 * b]), part, int(ranks[b - a])))
                    ranks[b - a] += 1
                    owners.append(row)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else ([],) * len(types)
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].take(pa.array(owners, pa.int64())), *map(pa.array, columns, types)],
                ["doc_id", *(c.split()[0] for c in PIECE_SCHEMA.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", filled("text").alias("text")).mapInArrow(run, f"doc_id {kind}, {PIECE_SCHEMA}")


def packed(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), sequence_id and offset. A
    null or empty text is a piece of one separator; repeated rows are packed
    each for itself; no rows give no rows; other columns are left out.
    """
    pieces = staged(token_pieces(docs, tokenizer_dir, capacity), "token-pieces")
    by_part = staged(pieces.groupBy("length", "source_part").agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("source_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "source_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(best_fit(counts, capacity), np.int64).reshape(-1, 4)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = shared.value
        # Ranges of a length lie together; shifting each length's ranks past those before makes one sorted list.
        width = int(ranges[:, 1].max(initial=0)) + 1
        keys = ranges[:, 0] * width + ranges[:, 1]
        for table in tables:
            length, rank = (table[name].to_numpy() for name in ("length", "rank"))
            found = np.searchsorted(keys, length * width + np.minimum(rank, width - 1), "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(table[name] for name in names),
                 pa.array(ranges[found, 2] + rank - ranges[found, 1]), pa.array(ranges[found, 3])],
                [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pieces.join(before, ["length", "source_part"])
            .select(*names, (F.col("before") + F.col("part_rank")).alias("rank"))
            .mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                               "sequence_id bigint, offset bigint"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed(documents(spark, tables_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
