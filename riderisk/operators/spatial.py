"""Spatial work: web-Mercator points, radius joins and hotspot cells.

A radius join is an equi-join on grid cells plus an exact distance filter. Each
crash sits in exactly one cell and each station is copied into the 3 x 3 block of
cells around its own, so any pair within the radius meets in exactly one cell and
no pair is produced twice. The cell side is at least the radius, which makes the
3 x 3 block sufficient. Catalyst plans it as a hash join (broadcast when the station
side is proven small) instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions import ground_cell_degrees, haversine_km, mercator_x, mercator_y
from riderisk.operators.joins import MAX_BROADCAST_ROWS, join_small

# Default radius of the station buffer, in web-Mercator map units (or ground metres).
DEFAULT_RADIUS = 250.0
# Default side of a hotspot cell, in web-Mercator map units.
DEFAULT_HOTSPOT_CELL = 250.0



def located_points(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose coordinates are both non-null and non-zero."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()
                    & (F.col(lat) != 0) & (F.col(lon) != 0))


def mercator_points(df: DataFrame, id_col: str, lat: str = "latitude",
                    lon: str = "longitude") -> DataFrame:
    """Project located rows to web-Mercator metres: (id, x, y)."""
    return located_points(df, lat, lon).select(
        id_col, mercator_x(lon).alias("x"), mercator_y(lat).alias("y"))


def _neighbour_cells(df: DataFrame, cx: str, cy: str) -> DataFrame:
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (df.withColumn("_dx", F.explode(offsets))
            .withColumn("_dy", F.explode(offsets))
            .withColumn(cx, F.col(cx) + F.col("_dx"))
            .withColumn(cy, F.col(cy) + F.col("_dy"))
            .drop("_dx", "_dy"))


# Salt values of the cell join when the station cells exceed the broadcast bound.
CELL_SALT_BUCKETS = 8


def _hash_join_cells(points: DataFrame, sites: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast the station cells when proven small, else a salted join (dense cells spread)."""
    return join_small(points, sites, ["_cx", "_cy"], "inner", max_rows, CELL_SALT_BUCKETS)


def mercator_radius_pairs(stations: DataFrame, crashes: DataFrame, radius: float = DEFAULT_RADIUS,
                          max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                          carry: list[str] | None = None) -> DataFrame:
    """Every (station, collision) whose Mercator distance is strictly below ``radius``.

    ``stations``: (station_id, latitude, longitude); ``crashes``: (collision_id,
    latitude, longitude, and any ``carry`` columns, which are kept on each pair so
    later aggregates need no second join). Rows without a usable location are ignored.
    """
    r = float(radius)
    carry = list(carry or [])
    s = mercator_points(stations, "station_id").select(
        "station_id", F.col("x").alias("sx"), F.col("y").alias("sy"),
        F.floor(F.col("x") / r).alias("_cx"), F.floor(F.col("y") / r).alias("_cy"))
    c = located_points(crashes).select(
        "collision_id", *carry, mercator_x("longitude").alias("x"), mercator_y("latitude").alias("y"))
    c = c.select("collision_id", *carry, "x", "y",
                 F.floor(F.col("x") / r).alias("_cx"), F.floor(F.col("y") / r).alias("_cy"))
    pairs = _hash_join_cells(c, _neighbour_cells(s, "_cx", "_cy"), max_broadcast_rows)
    dx, dy = F.col("x") - F.col("sx"), F.col("y") - F.col("sy")
    d2 = dx * dx + dy * dy
    return (pairs.where(d2 < F.lit(r * r))
            .select("station_id", "collision_id", F.sqrt(d2).alias("distance_m"), *carry))


def corridor_counts(lines: DataFrame, points: DataFrame, radius: float = DEFAULT_RADIUS,
                    cell: float = 2 * DEFAULT_RADIUS, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """For each straight line the number of points strictly closer to it than ``radius``; lines without any drop.

    ``lines``: distinct (a, b) with the ends (ax, ay) and (bx, by); ``points``: (x, y). A line covers, in
    each column of grid cells, the rows that it comes near while it is near that column. A point lies in
    one cell, so it meets a line once at most; the exact distance then decides.
    """
    r, side = F.lit(float(radius)), float(cell)

    def cells(low, high):
        return F.sequence(F.floor((low - r) / side), F.floor((high + r) / side))

    left, right = F.least("ax", "bx"), F.greatest("ax", "bx")
    covered = lines.withColumn("_cx", F.explode(cells(left, right)))
    # Where the line enters and leaves the column, widened by the radius; an upright line stays whole.
    width = F.col("bx") - F.col("ax")

    def height(x):
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(x - F.col("ax"), width)))
        return F.col("ay") + along * (F.col("by") - F.col("ay"))

    steep = F.abs(width) < 1.0
    enter, leave = height(F.col("_cx") * side - r), height((F.col("_cx") + 1) * side + r)
    low = F.when(steep, F.least("ay", "by")).otherwise(F.least(enter, leave))
    high = F.when(steep, F.greatest("ay", "by")).otherwise(F.greatest(enter, leave))
    covered = covered.withColumn("_cy", F.explode(cells(low, high)))
    placed = points.select("x", "y", F.floor(F.col("x") / side).alias("_cx"), F.floor(F.col("y") / side).alias("_cy"))
    met = join_small(covered, placed, ["_cx", "_cy"], "inner", max_broadcast_rows, CELL_SALT_BUCKETS)

    def squared(x, y):
        return (F.col("x") - x) * (F.col("x") - x) + (F.col("y") - y) * (F.col("y") - y)

    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    along = F.try_divide((F.col("x") - F.col("ax")) * dx + (F.col("y") - F.col("ay")) * dy, dx * dx + dy * dy)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    nearest = F.least(squared(F.col("ax"), F.col("ay")), squared(F.col("bx"), F.col("by")),
                      squared(F.col("ax") + along * dx, F.col("ay") + along * dy))
    return met.where(nearest < r * r).groupBy("a", "b").agg(F.count(F.lit(1)).alias("points"))


def max_abs_latitude(*frames: tuple[DataFrame, str]) -> float:
    """Largest |latitude| over several located point sets (one small aggregate each)."""
    best = 0.0
    for df, lat in frames:
        row = df.agg(F.max(F.abs(F.col(lat))).alias("m")).first()
        if row is not None and row["m"] is not None:
            best = max(best, float(row["m"]))
    return best


def ground_radius_pairs(stations: DataFrame, crashes: DataFrame, radius_m: float = DEFAULT_RADIUS,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every (station, collision) whose great-circle distance is strictly below ``radius_m`` metres.

    The grid is in degrees; its longitude side widens with the largest latitude in the
    data so that no qualifying pair falls outside the 3 x 3 block.
    """
    s_pts = located_points(stations)
    c_pts = located_points(crashes)
    dlat, dlon = ground_cell_degrees(radius_m, max_abs_latitude((s_pts, "latitude"),
                                                                (c_pts, "latitude")))
    s = s_pts.select("station_id", F.col("latitude").alias("slat"), F.col("longitude").alias("slon"),
                     F.floor(F.col("latitude") / dlat).alias("_cy"),
                     F.floor(F.col("longitude") / dlon).alias("_cx"))
    c = c_pts.select("collision_id", "latitude", "longitude",
                     F.floor(F.col("latitude") / dlat).alias("_cy"),
                     F.floor(F.col("longitude") / dlon).alias("_cx"))
    pairs = _hash_join_cells(c, _neighbour_cells(s, "_cx", "_cy"), max_broadcast_rows)
    dist = F.lit(1000.0) * haversine_km("slat", "slon", "latitude", "longitude")
    return (pairs.select("station_id", "collision_id", dist.alias("distance_m"))
            .where(F.col("distance_m") < F.lit(float(radius_m))))


def hotspot_grid(points: DataFrame, cell: float = DEFAULT_HOTSPOT_CELL) -> DataFrame:
    """Count Mercator points (x, y) per square cell of side ``cell``."""
    return (points.select(F.floor(F.col("x") / float(cell)).alias("cell_x"),
                          F.floor(F.col("y") / float(cell)).alias("cell_y"))
            .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("crashes")))
