"""The station table, built from ride start points.

Per start-station id the name comes from the ride with the smallest ``ride_id``
(then the smallest name, a null name last), and the location is the exact median
start point. Stations that share a name exactly are then merged: the smallest id
string is kept and the location is the median of the per-id medians. The alias
table maps every id to the id that is kept, so callers can remap or drop rides
under merged ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.quantiles import exact_medians

from riderisk.operators.trips import located_start
from riderisk.session import materialize


def stations_by_id(trips: DataFrame) -> DataFrame:
    """One row per start-station id: chosen name, exact median start location, ride count.

    The name and count are a plain partial aggregate. The medians use the distributed
    exact-quantile operator, because one station may hold a large share of all rides.
    """
    located = trips.where(located_start()).select(
        F.col("start_station_id").alias("station_id"), "ride_id",
        F.col("start_station_name").alias("name"), "start_lat", "start_lng")
    named = materialize(located.groupBy("station_id").agg(
        F.min_by("name", F.struct("ride_id", F.col("name").isNull(), "name")).alias("name"),
        F.count(F.lit(1)).alias("rides"),
        F.greatest(F.approx_count_distinct("start_lat"), F.approx_count_distinct("start_lng"))
        .alias("_distinct")))
    widest = named.agg(F.max("_distinct")).first()[0] or 0
    medians = exact_medians(located, ["station_id"], {"latitude": "start_lat", "longitude": "start_lng"},
                            widest_group=int(widest))
    return (named.join(medians, "station_id", "left")
            .select("station_id", "name", "latitude", "longitude", "rides"))


def station_aliases(by_id: DataFrame) -> DataFrame:
    """Every start id with the id its station keeps after merging equal names (null names merge)."""
    kept = by_id.groupBy(F.col("name").alias("_name")).agg(F.min("station_id").alias("kept_id"))
    joined = by_id.join(kept, F.col("name").eqNullSafe(F.col("_name")), "inner")
    return joined.select(F.col("station_id").alias("alias_id"), "name", "kept_id",
                         (F.col("station_id") == F.col("kept_id")).alias("is_kept"))


def station_catalog(by_id: DataFrame) -> DataFrame:
    """One station per distinct name: smallest id, median of the per-id median locations.

    Most names cover one or two ids, but all ids without a name form one group, so the
    medians use the exact-quantile operator, which bounds what one task holds.
    """
    ids = by_id.groupBy("name").agg(F.min("station_id").alias("station_id"))
    medians = exact_medians(by_id, ["name"], {"latitude": "latitude", "longitude": "longitude"})
    joined = ids.join(medians, ids["name"].eqNullSafe(medians["name"]), "left")
    return joined.select(ids["name"], "station_id", "latitude", "longitude")


def station_points(catalog: DataFrame) -> DataFrame:
    """Catalog stations with a usable location: both coordinates non-null and non-zero."""
    return catalog.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & (F.col("latitude") != 0) & (F.col("longitude") != 0))
