"""What other cameras saw around each alert, so that people can judge it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import geo
from tidewatch.operators import events as E
from tidewatch.operators import graph, sinks
from tidewatch.operators.detection import Detection
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import FieldTables

#: Sightings are counted in pieces of this length, so that a busy stretch of coast isn't one task.
PIECE_MICROS = 6 * 3600 * 1_000_000

#: Cells of cameras are as wide as the distance asked for, then a quarter of that, and so on for so many levels.
LEVELS = 6
#: Cameras whose points lie further apart than this part of the distance belong to no cell.
STILL = 1 / 64
AXES = ("x", "y", "z")


def _placed(sightings: DataFrame) -> DataFrame:
    """``sightings`` with their ``place``, their ``post`` (a camera at a place) and the place on the unit sphere."""
    place = F.concat_ws(" ", "lat", "lon")
    return sightings.select("*", place.alias("place"), F.concat_ws(" ", F.lit("post"), place, "camera_id").alias("post"),
                            *(v.alias(a) for a, v in zip(AXES, geo.unit_vector(F.col("lat"), F.col("lon")))))


def _cell(level: int, *steps):
    """Name of the cell around the finest cell (x_cell, y_cell, z_cell), or so many ``steps`` beside it."""
    up = 2 * (LEVELS - 1 - level)
    return F.concat_ws(" ", F.lit("cell"), F.lit(level), *(
        F.shiftright(f"{a}_cell", up) + step for a, step in zip(AXES, steps or (0, 0, 0))))


def _finest(chord: float, low: str = ""):
    # A camera is found by its box's lower corner, at most STILL of the distance from its points.
    return [F.floor(F.col(f"{low}{a}") / (chord * (1 + 2 * STILL) / 4 ** (LEVELS - 1))).alias(f"{a}_cell") for a in AXES]


def _members(placed: DataFrame, chord: float) -> DataFrame:
    """(camera_id, level, cell, parent, box) for each cell that a camera belongs to; one that moved about has a single row without a cell."""
    box = [f(a).alias(f"{side}_{a}") for a in AXES for side, f in (("low", F.min), ("high", F.max))]
    cameras = placed.groupBy("camera_id").agg(*box)
    still = F.greatest(*(F.col(f"high_{a}") - F.col(f"low_{a}") for a in AXES)) <= chord * STILL
    cells = F.array(*(F.struct(F.lit(n).alias("level"), _cell(n).alias("cell"), _cell(max(n - 1, 0)).alias("parent")) for n in range(LEVELS)))
    return cameras.select("*", *_finest(chord, "low_")).select(*cameras.columns, F.explode_outer(F.when(still, cells)).alias("c")).select(
        *cameras.columns, "c.*")


def _cells_around(places: DataFrame, members: DataFrame, chord: float, out: str) -> DataFrame:
    """(place, cell, verdict): the largest cells wholly within reach of a place ("inside"), and the smallest that its circle cuts ("edge").

    Only cells that the circle cuts are taken apart, so a place has far fewer cells than cameras around it.
    """
    tree = members.where("cell IS NOT NULL").groupBy("level", "cell", "parent").agg(
        *(F.min(f"low_{a}").alias(f"low_{a}") for a in AXES), *(F.max(f"high_{a}").alias(f"high_{a}") for a in AXES),
        (F.min("camera_id") == F.max("camera_id")).alias("alone"))
    sinks.write_table(tree, f"{out}/tree")
    tree = places.sparkSession.read.parquet(f"{out}/tree")
    least = sum(F.pow(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in AXES)
    most = sum(F.pow(F.greatest(F.col(f"high_{a}") - F.col(a), F.col(a) - F.col(f"low_{a}")), 2) for a in AXES)
    around = F.explode(F.array(*(_cell(0, *steps) for steps in graph.NEIGHBOUR_OFFSETS))).alias("cell")
    pairs, written = places.select("*", *_finest(chord)).select("place", *AXES, around), []
    for level in range(LEVELS):
        # Distances that rounding could move across the limit are left to the exact comparison of points.
        verdict = F.when(most <= chord**2 * (1 - 1e-9), "inside").when(F.col("alone") | F.lit(level == LEVELS - 1), "edge").otherwise("cut")
        met = pairs.join(tree.where(F.col("level") == level), "parent" if level else "cell").where(least <= chord**2 * (1 + 1e-9))
        written.append(f"{out}/level-{level}")
        sinks.write_table(met.select("place", *AXES, "cell", verdict.alias("verdict")), written[-1])
        cut = places.sparkSession.read.parquet(written[-1]).where("verdict = 'cut'")
        if cut.isEmpty():
            break
        pairs = cut.select("place", *AXES, F.col("cell").alias("parent"))
    return places.sparkSession.read.parquet(*written).where("verdict != 'cut'").select("place", "cell", "verdict")


def _answered(sightings: DataFrame, questions: DataFrame, wait: int) -> DataFrame:
    """``questions`` with what their ``series`` saw at most ``wait`` away: sightings, alerts, cameras, and the nearest before and after.

    A sighting counts from ``wait`` before it to ``wait`` after it, so that running sums answer a question at its own moment.
    """
    saw = F.struct("at", "msg_offset", "label", "camera_id")
    nothing = F.lit(None).cast(sightings.select(saw.alias("saw")).schema["saw"].dataType)

    def change(at, n, alerts, cameras, seen=nothing):
        return F.struct(at.alias("at"), F.lit(n).alias("n"), alerts.alias("alerts"), cameras.alias("cameras"), seen.alias("saw"))

    at, alert, none = F.col("at"), F.col("alert"), F.lit(0)
    changes = F.array(change(at - wait, 1, alert, F.col("comes")), change(at + wait + 1, -1, -alert, -F.col("goes")), change(at, 0, none, none, saw))
    rows = sightings.select("series", "piece", F.explode(changes).alias("c")).select("series", "piece", "c.*").unionByName(
        questions.withColumn("piece", F.floor(at / PIECE_MICROS)), allowMissingColumns=True)
    asks, offset = F.col("asked").isNotNull(), F.col("saw.msg_offset").desc()
    forth = Window.partitionBy("series", "piece").orderBy("at", asks, offset)
    back = Window.partitionBy("series", "piece").orderBy(F.desc("at"), asks.desc(), offset)
    so_far, before = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    rows = rows.select("*", *(F.last("saw", ignorenulls=True).over(w.rowsBetween(*before)).alias(f"{side}_previous")
                              for side, w in (("forth", forth), ("back", back))))

    def nearest(side, w):
        """The last sighting, or if the asking camera made it, the last one of another camera."""
        last, previous = F.last("saw", ignorenulls=True).over(w.rowsBetween(*so_far)), F.col(f"{side}_previous")
        other = F.last(F.when(previous["camera_id"] != F.col("saw.camera_id"), previous), ignorenulls=True).over(w.rowsBetween(*so_far))
        return F.when(last["camera_id"] != F.col("own"), last).otherwise(other).alias(side)

    return rows.select("asked", "at", "sign", "camera_id", *(F.sum(c).over(forth.rowsBetween(*so_far)).alias(c) for c in ("n", "alerts", "cameras")),
                       nearest("forth", forth), nearest("back", back)).where(asks)


def surroundings(sightings: DataFrame, reach: timedelta, distance_km: float) -> DataFrame:
    """For each alert, the sightings of other cameras at most ``reach`` before or after it and ``distance_km`` away.

    ``sightings`` has msg_offset, camera_id, at (microseconds), lat, lon, label and alert (1 or 0), none of them null
    but the label. Alerts aren't paired with sightings or cameras: each asks the cells that lie wholly within reach for their
    running counts. Only cameras at the edge, and those that moved about, are asked one by one.
    """
    spark, out = sightings.sparkSession, fresh_dir(sightings.sparkSession, "surroundings-cells")
    wait, chord = round(reach.total_seconds() * 1_000_000), geo.chord_for_km(distance_km)
    placed = _placed(sightings)
    sinks.write_table(_members(placed, chord), f"{out}/members")
    members = spark.read.parquet(f"{out}/members").select("camera_id", "cell")
    alerts = placed.where("alert = 1").select(F.col("msg_offset").alias("asked"), F.col("camera_id").alias("own"), "at", "place")
    places = placed.where("alert = 1").select("place", "lat", "lon", *AXES).dropDuplicates(["place"])
    cells = _cells_around(places, spark.read.parquet(f"{out}/members"), chord, out)
    inside = cells.where("verdict = 'inside'").select("place", "cell")

    posts = placed.select("post", "camera_id", "place", "lat", "lon").dropDuplicates(["post"])
    moved = posts.join(members.where("cell IS NULL"), "camera_id", "left_semi")
    far = graph.near_pairs(places, moved.dropDuplicates(["place"]), "place", distance_km).join(
        moved.select(F.col("place").alias("b"), "post", "camera_id"), "b").select(F.col("a").alias("place"), "post", "camera_id")
    edge = cells.where("verdict = 'edge'").join(members, "cell").join(
        posts.select("camera_id", "post", F.col("lat").alias("post_lat"), F.col("lon").alias("post_lon")), "camera_id").join(
        places.select("place", "lat", "lon"), "place").where(
        geo.haversine_km(F.col("lat"), F.col("lon"), F.col("post_lat"), F.col("post_lon")) <= distance_km)
    sinks.write_table(far.unionByName(edge.select("place", "post", "camera_id")), f"{out}/posts")
    single = spark.read.parquet(f"{out}/posts")

    # What the alert's own camera saw is taken away (``sign`` -1) where a cell counted it.
    mine = alerts.select("place", "own").distinct().join(members.withColumnRenamed("camera_id", "own"), "own").join(
        inside, ["place", "cell"]).select("place", "own", F.concat_ws(" ", F.lit("own"), "own").alias("series"))
    questions = (alerts.join(inside.withColumnRenamed("cell", "series"), "place").withColumn("sign", F.lit(1))
                 .unionByName(alerts.join(mine, ["place", "own"]).withColumn("sign", F.lit(-1)))
                 .withColumn("camera_id", F.lit(None).cast("string"))
                 .unionByName(alerts.join(single.withColumnRenamed("post", "series"), "place").where("own != camera_id").withColumn("sign", F.lit(1)))
                 .drop("place"))

    # A sighting stands in each piece from which it can be seen; there its camera comes and goes with gaps in its sightings.
    pieces = F.sequence(F.floor((F.col("at") - wait) / PIECE_MICROS), F.floor((F.col("at") + wait) / PIECE_MICROS))
    in_turn = Window.partitionBy("camera_id", "piece").orderBy("at", "msg_offset")
    seen = placed.select("msg_offset", "camera_id", "post", "at", "label", "alert", F.explode(pieces).alias("piece")).select(
        "*", F.coalesce(F.col("at") - F.lag("at").over(in_turn) > 2 * wait, F.lit(True)).cast("int").alias("comes"),
        F.coalesce(F.lead("at").over(in_turn) - F.col("at") > 2 * wait, F.lit(True)).cast("int").alias("goes"))
    series = members.join(inside.select("cell").distinct(), "cell").select("camera_id", F.col("cell").alias("series")).unionByName(
        mine.select(F.col("own").alias("camera_id"), "series").distinct())
    asked = seen.join(series, "camera_id").drop("post").unionByName(
        seen.withColumnRenamed("post", "series").join(single.select(F.col("post").alias("series")), "series", "left_semi"))
    answers = _answered(asked, questions, wait)

    def neighbour(side: str):
        apart = F.col(f"{side}.at") - F.col("at")
        return F.when((F.col("sign") == 1) & (F.abs(apart) <= wait), F.struct(
            F.abs(apart).alias("distance"), F.col(f"{side}.msg_offset").alias("msg_offset"),
            F.col(f"{side}.label").alias("label"), apart.alias("apart")))

    by_camera = answers.groupBy("asked", "camera_id").agg(
        *(F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("n", "alerts", "cameras")),
        F.min(F.least(neighbour("forth"), neighbour("back"))).alias("nearest"))
    # A camera that was asked at several posts counts once.
    cameras = F.when(F.col("camera_id").isNull(), F.col("cameras")).otherwise((F.col("n") > 0).cast("int"))
    found = by_camera.groupBy(F.col("asked").alias("msg_offset")).agg(
        F.sum("n").alias("neighbours"), F.sum(cameras).alias("cameras"), F.sum("alerts").alias("alerts"),
        F.min("nearest").alias("nearest"))
    return sightings.where("alert = 1").select("msg_offset").join(found, "msg_offset", "left").select(
        "msg_offset", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("neighbours", "cameras", "alerts")),
        F.col("nearest.msg_offset").alias("nearest_offset"), F.col("nearest.label").alias("nearest_label"),
        (F.col("nearest.apart") / 1e6).alias("seconds_apart"))


def alert_surroundings(spark: SparkSession, tables_dir: str, reach: timedelta = timedelta(hours=2), distance_km: float = 50.0,
                       output_dir: str | None = None) -> DataFrame:
    """What other cameras within a fast boat's reach saw shortly before and after each alert.

    Of messages delivered twice the first counts; those without a camera, a readable time or a valid point are left out.
    """
    out, d = output_dir or fresh_dir(spark, "surroundings"), Detection(FieldTables(spark, tables_dir))
    placed = E.with_point(E.with_event_time(d.routed(["alert", "track"], E.first_deliveries(d.events()))))
    sightings = placed.where("event_ts IS NOT NULL AND point IS NOT NULL AND camera_id != ''").select(
        "msg_offset", "camera_id", F.unix_micros("event_ts").alias("at"), "lat", "lon", "label",
        (F.col("route") == "alert").cast("int").alias("alert"))
    sinks.write_table(sightings, f"{out}/sightings")
    return surroundings(spark.read.parquet(f"{out}/sightings"), reach, distance_km)
