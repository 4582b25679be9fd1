"""Distributed graph building blocks: spatial candidate pairs, time runs and
connected components.

No step emits all pairs of a group. Spatial candidates come from a grid of
cells on the unit sphere whose side is the link distance, so only points in
neighbouring cells are compared; chains in time collapse into runs with
windowed lags; components come from alternating large-star / small-star
rounds, each round's edges written to the shared work folder to cut lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import geo

NEIGHBOUR_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _cells(df: DataFrame, lat: str, lon: str, cell: float) -> DataFrame:
    x, y, z = geo.unit_vector(F.col(lat), F.col(lon))
    return (df.withColumn("_cx", F.floor(x / F.lit(cell)))
            .withColumn("_cy", F.floor(y / F.lit(cell)))
            .withColumn("_cz", F.floor(z / F.lit(cell))))


def near_pairs(probes: DataFrame, points: DataFrame, id_col: str, distance_km: float) -> DataFrame:
    """Pairs (a, b) of a probe and a point at most ``distance_km`` apart.

    Both sides have ``id_col``, ``lat`` and ``lon``. Each probe looks into the 27
    grid cells around its own; the equi-join on cell keys yields candidates
    that the exact great-circle distance then filters.
    """
    cell = geo.chord_for_km(distance_km)
    offsets = F.array(*[F.array(F.lit(dx), F.lit(dy), F.lit(dz)) for dx, dy, dz in NEIGHBOUR_OFFSETS])
    looking = _cells(probes.select(id_col, "lat", "lon"), "lat", "lon", cell).select(
        F.col(id_col).alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.explode(offsets).alias("d"), "_cx", "_cy", "_cz",
    ).select("a", "a_lat", "a_lon",
             (F.col("_cx") + F.col("d")[0]).alias("_cx"),
             (F.col("_cy") + F.col("d")[1]).alias("_cy"),
             (F.col("_cz") + F.col("d")[2]).alias("_cz"))
    targets = _cells(points.select(id_col, "lat", "lon"), "lat", "lon", cell).select(
        F.col(id_col).alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "_cx", "_cy", "_cz")
    distance = geo.haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return looking.join(targets, on=["_cx", "_cy", "_cz"], how="inner").where(distance <= F.lit(distance_km)).select("a", "b")


def points_within(points: DataFrame, id_col: str, distance_km: float) -> DataFrame:
    """Pairs (a, b) with a < b of distinct points at most ``distance_km`` apart."""
    return near_pairs(points, points, id_col, distance_km).where(F.col("a") < F.col("b"))


def in_tasks(df: DataFrame, tasks: int | None) -> DataFrame:
    """``df`` in at most ``tasks`` partitions, without moving rows; None changes nothing."""
    return df if tasks is None else df.coalesce(tasks)


def _undirected(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each edge once as (a, b) with a < b; self-loops dropped."""
    return (in_tasks(edges, tasks).where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame, tasks: int | None) -> DataFrame:
    """Link every strictly larger neighbour of u to the least of u's
    neighbourhood (u included)."""
    nb = _neighbours(edges)
    least = nb.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _undirected(nb.where(F.col("v") > F.col("u")).join(least, on="u")
                       .select(F.col("v").alias("a"), F.col("m").alias("b")), tasks)


def _small_star(edges: DataFrame, tasks: int | None) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    smaller = _neighbours(edges).where(F.col("v") < F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(least, on="u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _undirected(spokes.unionByName(centres), tasks)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of a set of edges, equal when a round changed nothing."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.bit_xor(F.xxhash64(hashed))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """(id, component): component is the smallest id in id's component.

    A caller that knows how many ``tasks`` suit the number of edges can name it; small inputs
    then aren't spread over all shuffle partitions in each step.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node in
    O(log^2 n) rounds, each a few grouped joins over the edge list; no
    round gathers a component in one task. Each round's edges are written
    to a table in the shared work folder and read back, so plans and
    lineage stay one round long and a lost executor repeats one round.
    """
    from tidewatch.session import fresh_dir

    spark = nodes.sparkSession
    root = fresh_dir(spark, "components")
    current = _undirected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), tasks)
    in_tasks(current, tasks).write.parquet(f"{root}/round-0000")
    current = spark.read.parquet(f"{root}/round-0000")
    seen = _fingerprint(current)
    for round_no in itertools.count(1):
        path = f"{root}/round-{round_no:04d}"
        starred = _small_star(in_tasks(_large_star(current, tasks), tasks), tasks)
        in_tasks(starred, tasks).write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    # Converged edges form stars: each node next to its component's least id.
    centre = (_neighbours(current).groupBy("u").agg(F.min("v").alias("m"))
              .select(F.col("u").alias("id"), F.least("u", "m").alias("component")))
    ids = nodes.select("id").distinct()
    return (ids.join(centre, on="id", how="left")
            .select("id", F.coalesce("component", "id").alias("component")))


def run_starts(df: DataFrame, key: str, ts: str, gap_micros: int, bucket_micros: int) -> DataFrame:
    """Add ``run_start``: the first ``ts`` of the run each row belongs to.

    Within one ``key``, rows sorted by ``ts`` form a run while each step is
    at most ``gap_micros``. Windows run per (key, time bucket) so a hot key
    is split across tasks; a bucket that starts mid-run takes the last run
    start of earlier buckets from the small per-bucket summary.
    """
    micros = F.unix_micros(F.col(ts))
    bucketed = df.withColumn("_bucket", F.floor(micros / F.lit(bucket_micros)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    stepped = bucketed.withColumn("_prev", prev)
    bucket_last = stepped.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    ordered = Window.partitionBy(key).orderBy("_bucket")
    carry = bucket_last.withColumn("_carry_prev", F.lag("_last").over(ordered))
    stepped = stepped.join(carry.select(key, "_bucket", "_carry_prev"), on=[key, "_bucket"], how="left")
    prev_ts = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    is_start = prev_ts.isNull() | ((micros - F.unix_micros(prev_ts)) > F.lit(gap_micros))
    flagged = stepped.withColumn("_start", F.when(is_start, F.col(ts)))
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_local", F.max("_start").over(upto))
    starts = flagged.groupBy(key, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry_start", F.last("_bucket_start", ignorenulls=True).over(before))
    joined = flagged.join(starts.select(key, "_bucket", "_carry_start"), on=[key, "_bucket"], how="left")
    return (joined.withColumn("run_start", F.coalesce("_local", "_carry_start"))
            .drop("_bucket", "_prev", "_carry_prev", "_start", "_local", "_carry_start"))


def nearest_in_time(a_rows: DataFrame, b_rows: DataFrame, pair: list[str], ts: str, payload: str,
                    reach_micros: int, bucket_micros: int) -> DataFrame:
    """For each A row, the nearest B row of the same ``pair`` at or before and
    at or after it in ``ts``, when within ``reach_micros``.

    Rows are windowed per (pair, time bucket); B rows within reach of a
    bucket edge are copied into the neighbouring bucket, so the nearest B
    row within reach is always found without one task holding a whole pair.
    Returns (``payload`` of A as ``a``, ``payload`` of B as ``b``).
    """
    micros = F.unix_micros(F.col(ts))
    bucket = F.floor(micros / F.lit(bucket_micros))
    a = a_rows.select(*pair, ts, F.col(payload).alias("a_id"), F.lit(None).cast(b_rows.schema[payload].dataType)
                      .alias("b_id"), bucket.alias("_bucket"))
    start = bucket * F.lit(bucket_micros)
    homes = F.array(
        bucket,
        F.when(micros - start <= F.lit(reach_micros), bucket - 1),
        F.when(start + F.lit(bucket_micros) - micros <= F.lit(reach_micros), bucket + 1))
    b = b_rows.select(*pair, ts, F.lit(None).cast(a_rows.schema[payload].dataType).alias("a_id"),
                      F.col(payload).alias("b_id"), F.explode(F.filter(homes, lambda h: h.isNotNull()))
                      .alias("_bucket"))
    rows = a.unionByName(b)
    order = Window.partitionBy(*pair, "_bucket").orderBy(ts, F.col("b_id").isNull())
    b_point = F.when(F.col("b_id").isNotNull(), F.struct(F.col(ts).alias("t"), F.col("b_id").alias("id")))
    before = F.last(b_point, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(b_point, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = rows.select("a_id", micros.alias("_t"), before.alias("before"), after.alias("after")).where(
        F.col("a_id").isNotNull())
    links = []
    for side in ("before", "after"):
        near = found.where(F.col(side).isNotNull() & (
            F.abs(F.unix_micros(F.col(f"{side}.t")) - F.col("_t")) <= F.lit(reach_micros)))
        links.append(near.select(F.col("a_id").alias("a"), F.col(f"{side}.id").alias("b")))
    return links[0].unionByName(links[1])

