"""Named jobs of the ride-risk pipeline.

``JOBS`` maps a job name to a function ``(spark, folder) -> DataFrame`` that reads the
raw tables from ``folder``; ``REFERENCE_SQL`` maps the jobs whose result can be stated
in plain SQL to that statement (DuckDB dialect, used by the tests).
"""

from __future__ import annotations

from riderisk.plans import crash_jobs as _cj
from riderisk.plans import pricing_jobs as _pj
from riderisk.plans import reference_sql as _sql
from riderisk.plans import refresh_jobs as _rj
from riderisk.plans import station_jobs as _sj
from riderisk.plans import study_jobs as _dj
from riderisk.plans import trip_jobs as _tj

JOBS = {
    # collisions
    "crash_time_parts": _cj.crash_time_parts,
    "crash_timestamps": _cj.crash_timestamps,
    "crashes_in_year": _cj.crashes_in_year,
    "crashes_in_box": _cj.crashes_in_box,
    "bike_collision_ids": _cj.bike_collision_ids,
    "crash_bike_vehicle_flags": _cj.crash_bike_vehicle_flags,
    "clean_crashes": _cj.clean_crash_table,
    "bike_crashes": _cj.bike_crashes,
    "crash_scoring_inputs": _cj.crash_scoring_inputs,
    "crash_cleaning_funnel": _cj.crash_cleaning_funnel,
    "casualty_totals": _cj.casualty_totals,
    "crash_borough_profile": _cj.crash_borough_profile,
    "crash_hour_profile": _cj.crash_hour_profile,
    "crash_weekday_profile": _cj.crash_weekday_profile,
    "crash_mercator_points": _cj.crash_mercator_points,
    "crash_hotspot_grid": _cj.crash_hotspot_grid,
    "temporal_multiplier_grid": _cj.temporal_multiplier_grid,
    "temporal_week_matrix": _cj.temporal_week_matrix,
    "crash_week_counts": _cj.crash_week_counts,
    # rides
    "trip_durations": _tj.trip_durations,
    "plausible_trips": _tj.plausible_trips,
    "exploration_trips": _tj.exploration_trips,
    "destination_trips": _tj.destination_trips,
    "trip_features": _tj.trip_features,
    "trip_distances": _tj.trip_distances,
    "trip_rows_per_file": _tj.trip_rows_per_file,
    "landed_trips": _tj.landed_trip_table,
    "first_member_trips": _tj.first_member_trips,
    "trip_cleaning_funnel": _tj.trip_cleaning_funnel,
    "rider_share": _tj.rider_share,
    "trip_hour_profile": _tj.trip_hour_profile,
    "trip_weekday_profile": _tj.trip_weekday_profile,
    "trip_month_profile": _tj.trip_month_profile,
    "station_activity": _tj.station_activity,
    "top_start_stations": _tj.top_start_stations,
    "station_volume_layer": _tj.station_volume_layer,
    # stations
    "stations_by_id": _sj.stations_by_id,
    "station_aliases": _sj.station_aliases,
    "station_catalog": _sj.station_catalog,
    "pricing_trips": _sj.pricing_trips,
    "pricing_funnel": _sj.pricing_funnel,
    "crash_station_pairs": _sj.crash_station_pairs,
    "crash_station_pairs_ground": _sj.crash_station_pairs_ground,
    "station_crash_exposure": _sj.station_crash_exposure,
    "local_risk_scores": _sj.local_risk_scores,
    "trip_end_local_risk": _sj.trip_end_local_risk,
    "destination_risk": _sj.destination_risk,
    "station_risk_scores": _sj.station_risk_scores,
    "destination_lift": _sj.destination_lift,
    "top_risk_stations": _sj.top_risk_stations,
    "station_risk_summary": _sj.station_risk_summary,
    "station_risk_histogram": _sj.station_risk_histogram,
    "risk_thresholds": _sj.risk_thresholds,
    "station_risk_tiers": _sj.station_risk_tiers,
    "station_risk_layer": _sj.station_risk_layer,
    "corridor_risk": _sj.corridor_risk,
    "late_crash_refresh": _rj.late_crash_refresh,
    "station_risk_scores_ground": _sj.station_risk_scores_ground,
    # pricing
    "median_trip_durations": _pj.median_trip_durations,
    "rider_multipliers": _pj.rider_multipliers,
    "trips_with_station_risk": _pj.trips_with_station_risk,
    "trips_with_multipliers": _pj.trips_with_multipliers,
    "trip_risk_scores": _pj.trip_risk_scores,
    "trip_pricing": _pj.trip_pricing,
    "premium_grid": _pj.premium_grid,
    "factor_decomposition": _pj.factor_decomposition,
    "daypart_comparison": _pj.daypart_comparison,
    "premium_summary": _pj.premium_summary,
    "trip_score_summary": _pj.trip_score_summary,
    "premium_week_matrix": _pj.premium_week_matrix,
    "factor_week_matrix": _pj.factor_week_matrix,
    "tier_premium_summary": _pj.tier_premium_summary,
    "portfolio_economics": _pj.portfolio_economics,
    "premium_histogram": _pj.premium_histogram,
    "trip_score_quartiles_by_rider": _pj.trip_score_quartiles_by_rider,
    "duration_density_by_rider": _pj.duration_density_by_rider,
    "binned_duration_density": _pj.binned_duration_density,
    "premium_density_by_rider": _pj.premium_density_by_rider,
    "trip_score_density_by_rider": _pj.trip_score_density_by_rider,
    "quote_with_saved_factors": _pj.quote_with_saved_factors,
    "station_premium_monitor": _pj.station_premium_monitor,
    "monthly_business_case": _pj.monthly_business_case,
    "adverse_selection_stress": _pj.adverse_selection_stress,
    "premium_price_list": _pj.premium_price_list,
    # studies
    "station_risk_backtest": _dj.station_risk_backtest,
    "riding_hour_crash_rates": _dj.riding_hour_crash_rates,
    "model_parameter_sensitivity": _dj.model_parameter_sensitivity,
    "station_hour_pricing": _dj.station_hour_pricing,
}

REFERENCE_SQL = {
    name: getattr(_sql, f"{name.upper()}_SQL")
    for name in JOBS
    if hasattr(_sql, f"{name.upper()}_SQL")
}
