"""Late collision reports: an update equals a full rebuild, and a second one changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riderisk.operators import crashes as C
from riderisk.plans import pipeline as PL
from riderisk.plans import refresh_jobs as RJ
from riderisk.sources.tables import read_crashes, read_late_crashes, read_trips, read_vehicles
from tests.compare import normalise


@pytest.fixture(scope="module")
def model(spark, data_dir, tmp_path_factory):
    """The saved model of the small tables, and late reports that also correct and withdraw saved rows."""
    folder, base = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("model"))
    clean = PL.clean_crashes(spark, folder)
    RJ.save_station_model(PL.score_stations(read_trips(spark, folder), clean), clean, f"{base}/v1")
    known = read_crashes(spark, folder).where(C.in_box(F.col("latitude"), F.col("longitude")))
    moved = known.where("collision_id % 7 = 0").withColumn("cyclists_injured", F.lit(3).cast("bigint"))
    withdrawn = known.where("collision_id % 7 = 1").withColumn("latitude", F.lit(0.0))
    late = PL.stash(read_late_crashes(spark, folder).unionByName(moved).unionByName(withdrawn))
    RJ.refresh_late_crashes(spark, f"{base}/v1", late, read_vehicles(spark, folder), f"{base}/v2")
    return folder, base, late


def same(a, b) -> bool:
    return normalise(a.select(sorted(a.columns)).collect()) == normalise(b.select(sorted(b.columns)).collect())


def test_update_equals_a_rebuild(spark, model):
    folder, base, late = model
    clean = C.clean_crashes(C.with_late_reports(read_crashes(spark, folder), late), read_vehicles(spark, folder))
    rebuilt = PL.score_stations(read_trips(spark, folder), clean)
    assert same(spark.read.parquet(f"{base}/v2/crashes_clean"), clean)
    assert same(spark.read.parquet(f"{base}/v2/crashes_bike"), C.bike_crashes(clean))
    assert same(spark.read.parquet(f"{base}/v2/station_risk"), rebuilt.station_risk)


def test_the_same_reports_again_change_nothing(spark, model):
    folder, base, late = model
    again = RJ.refresh_late_crashes(spark, f"{base}/v2", late, read_vehicles(spark, folder), f"{base}/v3")
    changes = RJ.score_changes(spark.read.parquet(f"{base}/v2/station_risk"), again)
    assert changes.where("score_change <> 0 or accident_count_before <> accident_count_after").count() == 0
    for name in ("crashes_clean", "crashes_bike"):
        assert same(spark.read.parquet(f"{base}/v2/{name}"), spark.read.parquet(f"{base}/v3/{name}"))


def test_no_reports_move_no_score(spark, model):
    folder, base, late = model
    after = RJ.refresh_late_crashes(spark, f"{base}/v1", late.limit(0), read_vehicles(spark, folder), f"{base}/v4")
    changes = RJ.score_changes(spark.read.parquet(f"{base}/v1/station_risk"), after)
    assert changes.count() > 0 and changes.where("score_change <> 0").count() == 0
