"""Near-duplicate documents by shingle overlap, found with similarity sketches.

A document's set holds its distinct shingles, runs of a given number of words. Its
sketch has a fixed number of places: in each round every shingle is thrown into one place with a value, the
least value stays, and an earlier round beats a later one; once all places are
filled the rest of the rounds is skipped, and a last series of rounds, one for each
place, fills what chance left empty. Two sketches agree in a place about as often as their
sets overlap. Bands of places name the documents to compare, and a
link counts only when the full sets confirm it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import documents, filled, staged
from tidewatch.llm.word_hashes import hashed_words, mixed, seeds, text_slices
from tidewatch.operators.graph import connected_components, in_tasks

#: Overlap, as a percentage of the union, from which documents are linked.
PERCENT = 80

#: Words in a shingle. Fewer words link documents with more scattered changes: at 80 %
#: overlap, long texts may differ in about 2.3 % of their words with five, 5.7 % with two.
WIDTH = 5

#: Sketches have BANDS * ROWS places. Sets that overlap by 80 % share no band with
#: a chance of (1 - 0.8**5)**30, about 7 in a million.
BANDS, ROWS = 30, 5
PLACES = BANDS * ROWS

#: Members of a band up to which they are compared pair by pair; larger bands are compared in blocks.
PAIRED_BAND = 32

#: About the most shingles, and sets, in a block: what one comparison holds in memory.
BLOCK_SHINGLES, BLOCK_SETS = 32_000, 256

#: Documents for each task of the steps that follow the sketches.
ROWS_PER_TASK = 4000

_ROUND_SEEDS = seeds(2 * PLACES, start=1000)
_LAST = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text of fewer words is its own only shingle; one without words has none.
    """
    words, _, _, first = hashed_words(data, bounds)
    runs = [words]  # hashes of runs of one word, of two, and so on
    while len(runs) < width:
        runs.append(mixed(runs[-1][:-1] * np.uint64(3) + mixed(words[len(runs):])))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        n = max(1, min(width, b - a))
        sets.append(np.unique(runs[n - 1][a: b - n + 1]))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The similarity sketch of a set that isn't empty."""
    least = np.full(PLACES, _LAST)
    at_once = max(1, math.ceil(PLACES * (math.log(PLACES) + 2) / len(shingles)))
    done = 0
    while done < PLACES and (least == _LAST).any():
        rounds = np.arange(done, min(done + at_once, PLACES), dtype=np.uint64)
        thrown = mixed(shingles[None, :] ^ _ROUND_SEEDS[done: done + len(rounds), None])
        place = (thrown >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)
        value = (rounds[:, None] << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(least, place.ravel().astype(np.intp), value.ravel())
        done += len(rounds)
    for place in np.flatnonzero(least == _LAST):
        value = mixed(shingles ^ _ROUND_SEEDS[PLACES + place]).min() & np.uint64(0xFFFFFFFF)
        least[place] = np.uint64(PLACES + place) << np.uint64(32) | value
    return least


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    bands = sketches.reshape(len(sketches), BANDS, ROWS)
    keys = np.broadcast_to(seeds(BANDS), bands.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(5) + bands[:, :, row])
    return keys.view(np.int64)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, and for sets with shingles their digest and band keys."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row, end, data, bounds in text_slices(table["text"]):
                sets = shingle_sets(data, bounds, width)
                filled_rows = [s for s in sets if len(s)]
                keys = iter(band_keys(np.array([sketch(s) for s in filled_rows])) if filled_rows else ())
                yield pa.RecordBatch.from_arrays([
                    table["doc_id"][row:end], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", filled("text").alias("text")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and its whole set, as sorted 64-bit hashes."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for row, end, data, bounds in text_slices(table["text"]):
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"][row:end], pa.array([s.tobytes() for s in shingle_sets(data, bounds, width)], pa.binary())],
                    ["id", "shingles"])

    return docs.select("doc_id", filled("text").alias("text")).mapInArrow(run, "id bigint, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, tasks: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by ``percent`` of their union or more."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            keep = []
            for one, other in zip(table["one"], table["other"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield table.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ones = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    others = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    both = in_tasks(in_tasks(pairs.join(ones, "a"), tasks).join(others, "b"), tasks)
    return both.select("a", "b", "one", "other").mapInArrow(run, "a bigint, b bigint")


def _confirmed_in_blocks(apart: DataFrame, others: DataFrame, sets: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Links between members standing apart and others in the same large band.

    Both sides are dealt into blocks of bounded size, and a task compares two
    blocks with one matrix product, so only links become rows.
    """
    def blocks(members: DataFrame, count: str, name: str) -> DataFrame:
        shingles = F.col("volume") * F.col(count) / F.col("n")
        parts = F.ceil(F.greatest(shingles / BLOCK_SHINGLES, F.col(count) / BLOCK_SETS))
        part = F.pmod(F.xxhash64("id"), parts).alias("part")
        return (in_tasks(members.select("key", "id", part).join(sets, "id"), tasks).groupBy("key", "part")
                .agg(F.collect_list(F.struct("id", "shingles")).alias(name)).drop("part"))

    def counted(block: pa.StructScalar) -> tuple[np.ndarray, list[np.ndarray]]:
        values = block.values
        return values.field("id").to_numpy(), [np.frombuffer(s.as_buffer(), np.uint64) for s in values.field("shingles")]

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for one, other in zip(table["one"], table["other"]):
                (ids, left), (other_ids, right) = counted(one), counted(other)
                sizes = [np.array([len(s) for s in side]) for side in (left, right)]
                every = np.intersect1d(np.concatenate(left), np.concatenate(right))
                has = []
                for side, n in zip((left, right), sizes):
                    flat = np.concatenate(side)
                    at = np.minimum(np.searchsorted(every, flat), max(len(every) - 1, 0))
                    there = every[at] == flat if len(every) else np.zeros(len(flat), bool)
                    grid = np.zeros((len(side), len(every)), np.float32)
                    grid[np.repeat(np.arange(len(side)), n)[there], at[there]] = 1
                    has.append(grid)
                shared = (has[0] @ has[1].T).astype(np.int64)
                union = sizes[0][:, None] + sizes[1][None, :] - shared
                x, y = np.nonzero((100 * shared >= percent * union) & (ids[:, None] != other_ids[None, :]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(other_ids[y])], ["a", "b"])

    return (blocks(apart, "n_apart", "one").join(blocks(others, "n", "other"), "key").select("one", "other")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def _links(docs: DataFrame, nodes: DataFrame, percent: int, width: int, tasks: int) -> DataFrame:
    """Confirmed links between distinct sets that connect every group of near copies.

    ``nodes`` has id, n_shingles and bands. Comparing all members of a large band pair by pair
    would make as many rows as the square of its size. So each member is first
    compared with one centre, the document that shares most bands with others; in
    a group of copies that is one close to the original. A member that this leaves
    outside the main group of a band is compared with one member of that group,
    and only those still outside after that with all members of the band.
    """
    def kept(df: DataFrame, name: str) -> DataFrame:
        return staged(in_tasks(df, tasks), name)

    keyed = nodes.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared_keys = kept(keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume")).where("n > 1"),
                       "shared-bands")
    members = kept(keyed.drop("n_shingles").join(shared_keys, "key"), "band-members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = kept(_full_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), width), "shingle-sets")

    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    rank = F.struct("weight", (-F.col("id")).alias("minus"))
    weighed = in_tasks(members.select("key", "id").join(weight, "id"), tasks)
    heads = kept(weighed.groupBy("key").agg(F.max(rank).alias("head")), "band-heads")
    nearest = (in_tasks(members.select("key", "id").join(heads, "key"), tasks).groupBy("id").agg(F.max("head").alias("head"))
               .select(F.col("id").alias("a"), (-F.col("head.minus")).alias("b")).where("a != b"))
    to_centre = kept(_confirmed(nearest, sets, percent, tasks), "links-to-centre")

    mixed = _mixed_bands(members, to_centre.select(F.col("a").alias("id"), F.col("b").alias("group")), tasks)
    some = mixed.where("group = main").groupBy("key").agg(F.min_by("id", F.xxhash64("id", "key")).alias("b"))
    to_some = mixed.where("group != main").select("key", F.col("id").alias("a")).join(some, "key").select("a", "b")
    links = to_centre.unionByName(kept(_confirmed(in_tasks(to_some, tasks).distinct(), sets, percent, tasks), "links-to-some"))

    mixed = _mixed_bands(members, connected_components(
        members.select("id"), links.select(F.col("a").alias("src"), F.col("b").alias("dst")), tasks)
        .withColumnRenamed("component", "group"), tasks)
    apart = mixed.where("group != main")
    few = apart.where(F.col("n") <= PAIRED_BAND).select("key", F.col("id").alias("x"), F.col("group").alias("x_group"))
    pairs = (in_tasks(few.join(mixed, "key"), tasks).where("x_group != group")
             .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct())
    large = F.col("n") > PAIRED_BAND
    return (links.unionByName(kept(_confirmed(pairs, sets, percent, tasks), "links-in-small-bands"))
            .unionByName(kept(_confirmed_in_blocks(apart.where(large), mixed.where(large), sets, percent, tasks), "links-in-large-bands")))


def _mixed_bands(members: DataFrame, groups: DataFrame, tasks: int) -> DataFrame:
    """Members (key, id, n, volume, group, main, n_apart) of the bands with several groups.

    ``main`` is the largest group of the band and ``n_apart`` the number of members outside it.
    A member that ``groups`` (id, group) doesn't name is a group of its own.
    """
    grouped = staged(in_tasks(members.join(groups, "id", "left"), tasks)
                     .select("key", "id", "n", "volume", F.coalesce("group", "id").alias("group")), "grouped-members")
    sizes = in_tasks(grouped.groupBy("key", "group").agg(F.count("*").alias("size")), tasks)
    largest = staged(in_tasks(
        sizes.groupBy("key").agg(F.max(F.struct("size", "group")).alias("largest"), F.sum("size").alias("size"))
        .select("key", F.col("largest.group").alias("main"), (F.col("size") - F.col("largest.size")).alias("n_apart"))
        .where("n_apart > 0"), tasks), "mixed-bands")
    return staged(in_tasks(grouped.join(largest, "key"), tasks), "mixed-members")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """Group the rows of ``docs`` (whole-number doc_id, text) by overlap of their shingles of ``width`` words.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (that document itself), one row per input row. A null or
    empty text has no shingles and is linked with nothing. Rows that repeat get
    the same answer; no rows give no rows; other columns are ignored. Shingles
    are told apart by 64-bit hashes.
    """
    rows = staged(_sketched(docs, width), "sketches")
    tasks = 1 + rows.count() // ROWS_PER_TASK
    nodes = staged(in_tasks(rows.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")), tasks), "distinct-sets")
    links = _links(docs, nodes, percent, width, tasks).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = staged(in_tasks(connected_components(nodes, links, tasks).join(nodes.select("id", "digest"), "id"), tasks)
                    .select("digest", "component"), "near-groups")
    return rows.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were."""
    dropped = near_duplicate_groups(docs, percent, width).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies among all documents, by overlap of their word pairs."""
    return near_duplicate_groups(documents(spark, tables_dir), width=2)
