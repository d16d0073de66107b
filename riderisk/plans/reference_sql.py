"""Reference SQL for the jobs, in DuckDB's dialect, over views ``trips``, ``crashes``
and ``crash_vehicles``.

Each constant states what one job returns, written independently of the Spark
code: brute-force pairs instead of the grid join, window-function order statistics
instead of the distributed quantiles. Tests run both and compare. All shared
stages are common table expressions in ``_STAGES``; DuckDB skips the ones a query
does not use.

Numeric literals are cast to DOUBLE, because unqualified decimals in SQL would be
exact decimals and round differently from the doubles the jobs use.
"""

from __future__ import annotations

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_CLOCK = r"([01]?[0-9]|2[0-3]):[0-5][0-9]"

_STAGES = rf"""
WITH
cp AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(c.crash_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(c.crash_date, '%m/%d/%Y') AS DATE) END AS cdate,
    CASE WHEN c.crash_time IS NULL THEN 0
         WHEN regexp_full_match(c.crash_time, '{_CLOCK}')
         THEN CAST(split_part(c.crash_time, ':', 1) AS INTEGER) END AS chour,
    CASE WHEN c.crash_time IS NULL THEN 0
         WHEN regexp_full_match(c.crash_time, '{_CLOCK}')
         THEN CAST(split_part(c.crash_time, ':', 2) AS INTEGER) END AS cmin
  FROM crashes c),
cpt AS (
  SELECT *, CAST(cdate AS TIMESTAMP) + to_hours(chour) + to_minutes(cmin) AS cdt,
         CAST(isodow(cdate) AS INTEGER) AS cwd
  FROM cp),
bike_ids AS (
  SELECT DISTINCT collision_id FROM crash_vehicles
  WHERE regexp_matches(lower(vehicle_type), 'bicycle|bike')),
flagged AS (
  SELECT cpt.*, (b.collision_id IS NOT NULL) AS has_bike_vehicle
  FROM cpt LEFT JOIN bike_ids b ON cpt.collision_id = b.collision_id),
flagged2 AS (
  SELECT *, (has_bike_vehicle
     OR coalesce(regexp_matches(upper(vehicle_type_1), 'BIKE|BICYCLE|CYCLIST|E-BIK'), false)
     OR coalesce(regexp_matches(upper(vehicle_type_2), 'BIKE|BICYCLE|CYCLIST|E-BIK'), false)
     OR coalesce(cyclists_injured, 0) > 0 OR coalesce(cyclists_killed, 0) > 0) AS is_bike_crash
  FROM flagged),
in_year AS (SELECT * FROM flagged2 WHERE year(cdate) = 2025),
clean AS (
  SELECT * FROM in_year
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN 40.4::DOUBLE AND 40.95::DOUBLE
    AND longitude BETWEEN -74.3::DOUBLE AND -73.6::DOUBLE),
bike AS (SELECT * FROM clean WHERE is_bike_crash),
scoring AS (
  SELECT collision_id, latitude, longitude,
    (has_bike_vehicle OR coalesce(regexp_matches(upper(vehicle_type_1), 'BIKE|BICYCLE|CYCLIST'), false)) AS is_bike,
    CAST(coalesce(cyclists_injured, 0) + coalesce(cyclists_killed, 0) AS BIGINT) AS cyclist_injuries,
    persons_injured
  FROM clean),
cm AS (
  SELECT collision_id,
    6378137.0::DOUBLE * radians(longitude) AS x,
    6378137.0::DOUBLE * ln(tan(pi() / 4 + radians(latitude) / 2.0::DOUBLE)) AS y
  FROM clean WHERE latitude <> 0 AND longitude <> 0),
tp AS (
  SELECT t.*,
    CASE WHEN regexp_full_match(t.started_at, '{_ISO}')
         THEN try_cast(replace(t.started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts,
    CASE WHEN regexp_full_match(t.ended_at, '{_ISO}')
         THEN try_cast(replace(t.ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts
  FROM trips t),
tpd AS (
  SELECT *, CAST(trunc(date_diff('microsecond', s_ts, e_ts) / 1000000.0::DOUBLE) AS BIGINT)::DOUBLE
            / 60.0::DOUBLE AS dur
  FROM tp),
explo AS (
  SELECT * FROM tpd
  WHERE dur BETWEEN 1.0::DOUBLE AND 180.0::DOUBLE
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL),
loc AS (
  SELECT * FROM trips
  WHERE start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL),
id_name AS (
  SELECT station_id, name FROM (
    SELECT start_station_id AS station_id, start_station_name AS name,
           row_number() OVER (PARTITION BY start_station_id
                              ORDER BY ride_id, start_station_name NULLS LAST) AS rn
    FROM loc) WHERE rn = 1),
id_rank AS (
  SELECT start_station_id AS station_id, start_lat, start_lng,
         row_number() OVER (PARTITION BY start_station_id ORDER BY start_lat) - 1 AS r_lat,
         row_number() OVER (PARTITION BY start_station_id ORDER BY start_lng) - 1 AS r_lng,
         count(*) OVER (PARTITION BY start_station_id) AS n
  FROM loc),
id_med AS (
  SELECT station_id, max(n) AS rides,
    (min(start_lat) FILTER (WHERE r_lat IN ((n - 1) // 2, n // 2))
     + max(start_lat) FILTER (WHERE r_lat IN ((n - 1) // 2, n // 2))) / 2.0::DOUBLE AS latitude,
    (min(start_lng) FILTER (WHERE r_lng IN ((n - 1) // 2, n // 2))
     + max(start_lng) FILTER (WHERE r_lng IN ((n - 1) // 2, n // 2))) / 2.0::DOUBLE AS longitude
  FROM id_rank GROUP BY station_id),
by_id AS (
  SELECT m.station_id, n.name, m.latitude, m.longitude, m.rides
  FROM id_med m JOIN id_name n ON m.station_id = n.station_id),
cat_rank AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY latitude) - 1 AS r_lat,
            row_number() OVER (PARTITION BY name ORDER BY longitude) - 1 AS r_lng,
            count(*) OVER (PARTITION BY name) AS n
  FROM by_id),
catalog AS (
  SELECT name, min(station_id) AS station_id,
    (min(latitude) FILTER (WHERE r_lat IN ((n - 1) // 2, n // 2))
     + max(latitude) FILTER (WHERE r_lat IN ((n - 1) // 2, n // 2))) / 2.0::DOUBLE AS latitude,
    (min(longitude) FILTER (WHERE r_lng IN ((n - 1) // 2, n // 2))
     + max(longitude) FILTER (WHERE r_lng IN ((n - 1) // 2, n // 2))) / 2.0::DOUBLE AS longitude
  FROM cat_rank GROUP BY name),
sp AS (
  SELECT station_id, latitude AS slat, longitude AS slon,
    6378137.0::DOUBLE * radians(longitude) AS sx,
    6378137.0::DOUBLE * ln(tan(pi() / 4 + radians(latitude) / 2.0::DOUBLE)) AS sy
  FROM catalog
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0),
pairs AS (
  SELECT sp.station_id, cm.collision_id,
         sqrt((cm.x - sp.sx) * (cm.x - sp.sx) + (cm.y - sp.sy) * (cm.y - sp.sy)) AS distance_m
  FROM sp, cm
  WHERE (cm.x - sp.sx) * (cm.x - sp.sx) + (cm.y - sp.sy) * (cm.y - sp.sy) < 62500.0::DOUBLE),
ground_pairs AS (
  SELECT station_id, collision_id, distance_m FROM (
    SELECT station_id, collision_id,
      1000.0::DOUBLE * (2.0::DOUBLE * 6371.0::DOUBLE
        * asin(sqrt(CASE WHEN a > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE a END))) AS distance_m
    FROM (
      SELECT sp.station_id, c.collision_id,
        sin((radians(c.latitude) - radians(sp.slat)) / 2) * sin((radians(c.latitude) - radians(sp.slat)) / 2)
        + cos(radians(sp.slat)) * cos(radians(c.latitude))
          * sin((radians(c.longitude) - radians(sp.slon)) / 2)
          * sin((radians(c.longitude) - radians(sp.slon)) / 2) AS a
      FROM sp, clean c WHERE c.latitude <> 0 AND c.longitude <> 0))
  WHERE distance_m < 250.0::DOUBLE),
exposure_counts AS (
  SELECT p.station_id, count(*) AS accident_count,
         count(*) FILTER (WHERE s.is_bike) AS bike_accident_count,
         sum(s.cyclist_injuries) AS cyclist_injuries,
         sum(coalesce(s.persons_injured, 0)) AS total_injuries
  FROM pairs p JOIN scoring s ON p.collision_id = s.collision_id GROUP BY p.station_id),
exposure0 AS (
  SELECT sp.station_id,
    CAST(coalesce(e.accident_count, 0) AS BIGINT) AS accident_count,
    CAST(coalesce(e.bike_accident_count, 0) AS BIGINT) AS bike_accident_count,
    CAST(coalesce(e.cyclist_injuries, 0) AS BIGINT) AS cyclist_injuries,
    CAST(coalesce(e.total_injuries, 0) AS BIGINT) AS total_injuries
  FROM sp LEFT JOIN exposure_counts e ON sp.station_id = e.station_id),
exposure AS (
  SELECT *,
    CASE WHEN bike_accident_count = 0 THEN 0.0::DOUBLE
         ELSE cyclist_injuries::DOUBLE / bike_accident_count::DOUBLE END AS bike_severity,
    CASE WHEN accident_count = 0 THEN 0.0::DOUBLE
         ELSE total_injuries::DOUBLE / accident_count::DOUBLE END AS severity_score,
    CASE WHEN accident_count = 0 THEN 0.0::DOUBLE
         ELSE bike_accident_count::DOUBLE / accident_count::DOUBLE END AS bike_accident_rate
  FROM exposure0),
xb AS (
  SELECT min(bike_accident_count)::DOUBLE AS b0, max(bike_accident_count)::DOUBLE AS b1,
         min(cyclist_injuries)::DOUBLE AS c0, max(cyclist_injuries)::DOUBLE AS c1,
         min(accident_count)::DOUBLE AS a0, max(accident_count)::DOUBLE AS a1
  FROM exposure),
local_risk AS (
  SELECT station_id, greatest(0.10::DOUBLE,
      0.4::DOUBLE * CASE WHEN b1 = b0 THEN 0.0::DOUBLE ELSE (bike_accident_count - b0) / (b1 - b0) END
    + 0.4::DOUBLE * CASE WHEN c1 = c0 THEN 0.0::DOUBLE ELSE (cyclist_injuries - c0) / (c1 - c0) END
    + 0.2::DOUBLE * CASE WHEN a1 = a0 THEN 0.0::DOUBLE ELSE (accident_count - a0) / (a1 - a0) END
  ) AS local_risk_score
  FROM exposure, xb),
ends AS (
  SELECT t.ride_id, t.start_station_id, t.end_station_id, l.local_risk_score AS end_local_risk
  FROM trips t JOIN local_risk l ON t.end_station_id = l.station_id
  WHERE t.start_station_id IS NOT NULL),
dest AS (
  SELECT l.station_id, l.local_risk_score,
    CAST(coalesce(m.matched, 0) AS BIGINT) AS matched_trips,
    CASE WHEN coalesce(m.matched, 0) > 0 THEN m.mean_end ELSE l.local_risk_score END
      AS destination_risk_score
  FROM local_risk l LEFT JOIN (
    SELECT start_station_id, count(*) AS matched, avg(end_local_risk) AS mean_end
    FROM ends GROUP BY start_station_id) m ON m.start_station_id = l.station_id),
dest2 AS (
  SELECT *, 0.7::DOUBLE * local_risk_score + (1.0::DOUBLE - 0.7::DOUBLE) * destination_risk_score
            AS risk_score
  FROM dest),
station_risk AS (
  SELECT c.station_id, c.name, c.latitude, c.longitude, e.accident_count, e.bike_accident_count,
    e.cyclist_injuries, e.total_injuries, e.bike_severity, e.severity_score, e.bike_accident_rate,
    d.local_risk_score, d.destination_risk_score, d.risk_score
  FROM catalog c JOIN exposure e ON c.station_id = e.station_id
  JOIN dest2 d ON c.station_id = d.station_id),
cells AS (
  SELECT CAST(h.range AS INTEGER) AS hour, CAST(d.range AS INTEGER) AS dow
  FROM range(24) h, range(1, 8) d),
grid_counts AS (
  SELECT chour AS hour, cwd AS dow, count(*) AS n FROM bike
  WHERE chour IS NOT NULL AND cwd IS NOT NULL GROUP BY chour, cwd),
grid AS (
  SELECT c.hour, c.dow, CAST(coalesce(g.n, 0) AS BIGINT) AS accident_count
  FROM cells c LEFT JOIN grid_counts g ON c.hour = g.hour AND c.dow = g.dow),
tgrid AS (
  SELECT hour, dow, accident_count,
    CASE WHEN avg(accident_count) OVER () = 0 THEN 1.0::DOUBLE
         ELSE accident_count::DOUBLE / avg(accident_count) OVER () END AS temporal_multiplier
  FROM grid),
pt AS (
  SELECT * FROM tpd
  WHERE start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
    AND start_station_id IN (SELECT station_id FROM catalog)),
dur_groups AS (
  SELECT member_casual AS mc, false AS tot, dur FROM pt WHERE dur IS NOT NULL
  UNION ALL
  SELECT NULL AS mc, true AS tot, dur FROM pt WHERE dur IS NOT NULL),
dur_rank AS (
  SELECT mc, tot, dur, row_number() OVER (PARTITION BY mc, tot ORDER BY dur) - 1 AS r,
         count(*) OVER (PARTITION BY mc, tot) AS n
  FROM dur_groups),
medians AS (
  SELECT mc AS member_casual, tot AS is_total, max(n) AS rides,
         (min(dur) + max(dur)) / 2.0::DOUBLE AS median_minutes
  FROM dur_rank WHERE r IN ((n - 1) // 2, n // 2) GROUP BY mc, tot),
rider AS (
  SELECT m.member_casual, m.median_minutes,
    CASE WHEN t.median_minutes <> 0 THEN m.median_minutes / t.median_minutes END AS rider_multiplier
  FROM medians m, (SELECT median_minutes FROM medians WHERE is_total) t
  WHERE NOT m.is_total),
praw AS (
  SELECT pt.ride_id, pt.start_station_id, pt.member_casual, pt.source_archive,
    CAST(hour(pt.s_ts) AS INTEGER) AS hour_of_day, CAST(isodow(pt.s_ts) AS INTEGER) AS day_of_week,
    sr.risk_score AS start_station_risk_score,
    sr.bike_severity AS start_bike_severity, sr.bike_accident_rate AS start_bike_accident_rate,
    CASE WHEN pt.s_ts IS NULL THEN 1.0::DOUBLE ELSE g.temporal_multiplier END AS temporal_multiplier,
    r.rider_multiplier
  FROM pt JOIN station_risk sr ON sr.station_id = pt.start_station_id
  LEFT JOIN tgrid g ON g.hour = hour(pt.s_ts) AND g.dow = isodow(pt.s_ts)
  LEFT JOIN rider r ON r.member_casual IS NOT DISTINCT FROM pt.member_casual),
praw2 AS (
  SELECT *, start_station_risk_score * temporal_multiplier * rider_multiplier AS trip_risk_raw
  FROM praw),
pbounds AS (SELECT min(trip_risk_raw) AS lo, max(trip_risk_raw) AS hi FROM praw2),
pscored AS (
  SELECT p.*, CASE WHEN p.trip_risk_raw IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0::DOUBLE
                   ELSE (p.trip_risk_raw - b.lo) / (b.hi - b.lo) END AS trip_risk_score
  FROM praw2 p, pbounds b),
priced AS (
  SELECT *, CASE WHEN trip_risk_score IS NULL THEN NULL ELSE
    least(greatest(floor((0.5::DOUBLE + 1.5::DOUBLE * trip_risk_score) * 100.0::DOUBLE + 0.5::DOUBLE)
                   / 100.0::DOUBLE, 0.5::DOUBLE), 2.0::DOUBLE) END AS premium_usd
  FROM pscored),
factors AS (
  SELECT hour_of_day, day_of_week,
    avg(start_station_risk_score) AS avg_station_risk, avg(temporal_multiplier) AS avg_temporal,
    avg(rider_multiplier) AS avg_rider, avg(premium_usd) AS avg_premium, count(*) AS trip_count
  FROM priced GROUP BY hour_of_day, day_of_week),
sr_q AS (
  SELECT score, n, v, r FROM (
    SELECT 'local_risk_score' AS score, local_risk_score AS v,
           row_number() OVER (ORDER BY local_risk_score) - 1 AS r, count(*) OVER () AS n
    FROM station_risk WHERE local_risk_score IS NOT NULL
    UNION ALL
    SELECT 'risk_score' AS score, risk_score AS v,
           row_number() OVER (ORDER BY risk_score) - 1 AS r, count(*) OVER () AS n
    FROM station_risk WHERE risk_score IS NOT NULL)),
sr_pct AS (
  SELECT score,
    {{lin:p25:0.25}}, {{lin:p50:0.5}}, {{lin:p75:0.75}}
  FROM sr_q GROUP BY score),
tiers AS (
  SELECT s.station_id, s.risk_score,
    CASE WHEN s.risk_score < q.p25 THEN 'low' WHEN s.risk_score < q.p75 THEN 'medium'
         ELSE 'high' END AS tier
  FROM station_risk s, (SELECT * FROM sr_pct WHERE score = 'risk_score') q),
tiers2 AS (
  SELECT *, CASE tier WHEN 'low' THEN '#2ecc71' WHEN 'medium' THEN '#f39c12' ELSE '#e74c3c' END
            AS color
  FROM tiers)
"""


def _linear(name: str, p: float) -> str:
    pos = f"({p}::DOUBLE * (max(n) - 1)::DOUBLE)"
    row_pos = f"({p}::DOUBLE * (n - 1)::DOUBLE)"
    lo = f"max(v) FILTER (WHERE r = floor({row_pos}))"
    hi = f"max(v) FILTER (WHERE r = ceil({row_pos}))"
    return f"({lo} + ({pos} - floor({pos})) * ({hi} - {lo})) AS {name}"


def _expand(sql: str) -> str:
    for spec in ("p25:0.25", "p50:0.5", "p75:0.75"):
        name, p = spec.split(":")
        sql = sql.replace("{lin:" + spec + "}", _linear(name, float(p)))
    return sql


STAGES = _expand(_STAGES)


def _q(select: str) -> str:
    return STAGES + select


# ---- crash jobs --------------------------------------------------------------------------------

CRASH_TIME_PARTS_SQL = _q("SELECT collision_id, cdate AS crash_date, chour AS hour, cwd AS weekday FROM cpt")
CRASH_TIMESTAMPS_SQL = _q("SELECT collision_id, cdate AS crash_date, cdt AS crash_dt FROM cpt")
CRASHES_IN_YEAR_SQL = _q("SELECT collision_id, cdate AS crash_date FROM cpt WHERE year(cdate) = 2025")
CRASHES_IN_BOX_SQL = _q("""SELECT collision_id, latitude, longitude FROM crashes
  WHERE latitude BETWEEN 40.4::DOUBLE AND 40.95::DOUBLE AND longitude BETWEEN -74.3::DOUBLE AND -73.6::DOUBLE""")
BIKE_COLLISION_IDS_SQL = _q("SELECT collision_id FROM bike_ids")
CRASH_BIKE_VEHICLE_FLAGS_SQL = _q("SELECT collision_id, has_bike_vehicle FROM flagged")
CLEAN_CRASHES_SQL = _q("""SELECT collision_id, cdate AS crash_date, cdt AS crash_dt,
  CAST(hour(cdt) AS INTEGER) AS hour, cwd AS weekday, borough, latitude, longitude, persons_injured,
  persons_killed, cyclists_injured, cyclists_killed, vehicle_type_1, vehicle_type_2,
  contributing_factor_1, has_bike_vehicle, is_bike_crash FROM clean""")
BIKE_CRASHES_SQL = _q("""SELECT collision_id, cdate AS crash_date, chour AS hour, cwd AS weekday,
  cyclists_injured, cyclists_killed FROM bike""")
CRASH_SCORING_INPUTS_SQL = _q("SELECT * FROM scoring")
CRASH_CLEANING_FUNNEL_SQL = _q("""
, k AS (SELECT (SELECT count(*) FROM crashes) AS k1, (SELECT count(*) FROM in_year) AS k2,
             (SELECT count(*) FROM clean) AS k3, (SELECT count(*) FROM bike) AS k4),
steps AS (
  SELECT 1 AS step_no, 'read' AS step, k1 AS kept, k1 AS prev FROM k UNION ALL
  SELECT 2, 'year', k2, k1 FROM k UNION ALL
  SELECT 3, 'box', k3, k2 FROM k UNION ALL
  SELECT 4, 'bike', k4, k3 FROM k)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(kept AS BIGINT) AS rows_kept,
  CAST(CASE WHEN step_no = 1 THEN 0 ELSE prev - kept END AS BIGINT) AS rows_removed,
  CASE WHEN step_no = 1 THEN 0.0::DOUBLE WHEN prev = 0 THEN NULL
       ELSE (prev - kept)::DOUBLE / prev::DOUBLE END AS share_removed
FROM steps""")
CASUALTY_TOTALS_SQL = _q("""SELECT count(*) AS bike_crashes,
  CAST(coalesce(sum(coalesce(cyclists_injured, 0)), 0) AS BIGINT) AS cyclists_injured,
  CAST(coalesce(sum(coalesce(cyclists_killed, 0)), 0) AS BIGINT) AS cyclists_killed FROM bike""")
CRASH_BOROUGH_PROFILE_SQL = _q("""SELECT coalesce(borough, 'UNKNOWN') AS borough, count(*) AS crashes
  FROM bike GROUP BY 1""")
CRASH_HOUR_PROFILE_SQL = _q("SELECT chour AS hour, count(*) AS crashes FROM bike WHERE chour IS NOT NULL GROUP BY 1")
CRASH_WEEKDAY_PROFILE_SQL = _q("""SELECT cwd AS weekday,
  ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][cwd] AS day_name, count(*) AS crashes
  FROM bike WHERE cwd IS NOT NULL GROUP BY cwd""")
CRASH_MERCATOR_POINTS_SQL = _q("SELECT collision_id, x, y FROM cm")
CRASH_HOTSPOT_GRID_SQL = _q("""SELECT CAST(floor(x / 250.0::DOUBLE) AS BIGINT) AS cell_x,
  CAST(floor(y / 250.0::DOUBLE) AS BIGINT) AS cell_y, count(*) AS crashes FROM cm GROUP BY 1, 2""")
TEMPORAL_MULTIPLIER_GRID_SQL = _q("SELECT hour, dow, accident_count, temporal_multiplier FROM tgrid")
CRASH_WEEK_COUNTS_SQL = _q("SELECT hour, dow, accident_count FROM tgrid")


def _week(value: str, source: str, hour: str, dow: str, extra: str = "") -> str:
    days = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    cols = ", ".join(f"CAST(max({value}) FILTER (WHERE {dow} = {i}) AS DOUBLE) AS {d}"
                     for i, d in enumerate(days, start=1))
    keys = f"{extra}{hour}"
    sel = f"{extra}{hour} AS hour" if not extra else f"{extra}{hour} AS hour"
    return f"SELECT {sel}, {cols} FROM {source} WHERE {hour} IS NOT NULL GROUP BY {keys}"


TEMPORAL_WEEK_MATRIX_SQL = _q(_week("temporal_multiplier", "tgrid", "hour", "dow"))

# ---- trip jobs ---------------------------------------------------------------------------------

TRIP_DURATIONS_SQL = _q("SELECT ride_id, s_ts AS started_at, e_ts AS ended_at, dur AS duration_min FROM tpd")
PLAUSIBLE_TRIPS_SQL = _q("SELECT ride_id, dur AS duration_min FROM tpd WHERE dur BETWEEN 1.0::DOUBLE AND 180.0::DOUBLE")
EXPLORATION_TRIPS_SQL = _q("""SELECT ride_id, start_station_name, member_casual, s_ts AS started_at,
  dur AS duration_min, start_lat, start_lng FROM explo""")
DESTINATION_TRIPS_SQL = _q("""SELECT ride_id, start_station_id, end_station_id FROM trips
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL""")
TRIP_FEATURES_SQL = _q("""SELECT ride_id, CAST(hour(s_ts) AS INTEGER) AS hour_of_day,
  CAST(isodow(s_ts) AS INTEGER) AS day_of_week, CAST(month(s_ts) AS INTEGER) AS month,
  CASE WHEN s_ts IS NULL THEN NULL WHEN hour(s_ts) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
  CASE WHEN member_casual IS NULL THEN NULL WHEN member_casual = 'casual' THEN 1 ELSE 0 END AS user_type_encoded
  FROM tp""")
TRIP_DISTANCES_SQL = _q("""SELECT ride_id,
  2.0::DOUBLE * 6371.0::DOUBLE * asin(sqrt(CASE WHEN a > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE a END))
    AS distance_km
FROM (SELECT ride_id,
    sin((radians(end_lat) - radians(start_lat)) / 2) * sin((radians(end_lat) - radians(start_lat)) / 2)
    + cos(radians(start_lat)) * cos(radians(end_lat))
      * sin((radians(end_lng) - radians(start_lng)) / 2) * sin((radians(end_lng) - radians(start_lng)) / 2) AS a
  FROM trips)""")
TRIP_ROWS_PER_FILE_SQL = _q("SELECT source_archive, source_member, count(*) AS rows FROM trips GROUP BY 1, 2")
FIRST_MEMBER_TRIPS_SQL = _q("""SELECT ride_id, s_ts AS started_at, e_ts AS ended_at, start_station_id,
  end_station_id, member_casual, source_archive, source_member FROM tp WHERE ends_with(source_member, '_1.csv')""")
TRIP_CLEANING_FUNNEL_SQL = _q("""
, k AS (SELECT count(*) AS k1,
    count(*) FILTER (WHERE dur BETWEEN 1.0::DOUBLE AND 180.0::DOUBLE) AS k2,
    count(*) FILTER (WHERE dur BETWEEN 1.0::DOUBLE AND 180.0::DOUBLE AND start_lat IS NOT NULL
      AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL) AS k3 FROM tpd),
steps AS (SELECT 1 AS step_no, 'read' AS step, k1 AS kept, k1 AS prev FROM k UNION ALL
  SELECT 2, 'duration', k2, k1 FROM k UNION ALL SELECT 3, 'coordinates', k3, k2 FROM k)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(kept AS BIGINT) AS rows_kept,
  CAST(CASE WHEN step_no = 1 THEN 0 ELSE prev - kept END AS BIGINT) AS rows_removed,
  CASE WHEN step_no = 1 THEN 0.0::DOUBLE WHEN prev = 0 THEN NULL
       ELSE (prev - kept)::DOUBLE / prev::DOUBLE END AS share_removed
FROM steps""")
RIDER_SHARE_SQL = _q("""SELECT member_casual, count(*) AS rides,
  count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM explo GROUP BY member_casual""")


def _profile(part: str, expr: str, values: str) -> str:
    return _q(f"""
, c AS (SELECT member_casual, {expr} AS {part}, count(*) AS n FROM explo GROUP BY 1, 2),
t AS (SELECT DISTINCT member_casual FROM c),
ax AS (SELECT CAST(range AS INTEGER) AS {part} FROM range({values})),
g AS (SELECT t.member_casual, ax.{part}, CAST(coalesce(c.n, 0) AS BIGINT) AS rides
      FROM t CROSS JOIN ax LEFT JOIN c ON c.member_casual IS NOT DISTINCT FROM t.member_casual
      AND c.{part} = ax.{part})
SELECT member_casual, {part}, rides,
  rides::DOUBLE / sum(rides) OVER (PARTITION BY member_casual) AS share FROM g""")


TRIP_HOUR_PROFILE_SQL = _profile("hour", "CAST(hour(s_ts) AS INTEGER)", "0, 24")
TRIP_WEEKDAY_PROFILE_SQL = _profile("weekday", "CAST(isodow(s_ts) AS INTEGER)", "1, 8")
TRIP_MONTH_PROFILE_SQL = _profile("month", "CAST(month(s_ts) AS INTEGER)", "1, 13")
STATION_ACTIVITY_SQL = _q("""
, r AS (SELECT start_station_name, member_casual, start_lat, start_lng,
    row_number() OVER (PARTITION BY start_station_name ORDER BY start_lat) - 1 AS r_lat,
    row_number() OVER (PARTITION BY start_station_name ORDER BY start_lng) - 1 AS r_lng,
    count(*) OVER (PARTITION BY start_station_name) AS n FROM explo),
a AS (SELECT start_station_name, max(n) AS rides,
    avg(CASE WHEN member_casual IS NULL THEN NULL WHEN member_casual = 'casual' THEN 1.0::DOUBLE
             ELSE 0.0::DOUBLE END) AS casual_rate,
    (min(start_lat) FILTER (WHERE r_lat IN ((n - 1) // 2, n // 2))
     + max(start_lat) FILTER (WHERE r_lat IN ((n - 1) // 2, n // 2))) / 2.0::DOUBLE AS latitude,
    (min(start_lng) FILTER (WHERE r_lng IN ((n - 1) // 2, n // 2))
     + max(start_lng) FILTER (WHERE r_lng IN ((n - 1) // 2, n // 2))) / 2.0::DOUBLE AS longitude
  FROM r GROUP BY start_station_name)
SELECT * FROM a WHERE start_station_name IS NOT NULL AND casual_rate IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL""")
TOP_START_STATIONS_SQL = _q("""
, c AS (SELECT start_station_name, count(*) AS rides FROM explo GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY rides DESC, start_station_name ASC NULLS LAST) AS INTEGER)
        AS rank, start_station_name, rides FROM c)
SELECT * FROM r WHERE rank <= 20""")
STATION_VOLUME_LAYER_SQL = STATION_ACTIVITY_SQL.replace(
    "SELECT * FROM a WHERE", ", b AS (SELECT * FROM a WHERE").replace(
    "AND latitude IS NOT NULL AND longitude IS NOT NULL",
    "AND latitude IS NOT NULL AND longitude IS NOT NULL)\n"
    "SELECT start_station_name, latitude, longitude, rides, casual_rate,\n"
    "  3.0::DOUBLE + 12.0::DOUBLE * rides::DOUBLE / (max(rides) OVER ())::DOUBLE AS radius FROM b")

# ---- station jobs ------------------------------------------------------------------------------

STATIONS_BY_ID_SQL = _q("SELECT station_id, name, latitude, longitude, rides FROM by_id")
STATION_ALIASES_SQL = _q("""SELECT b.station_id AS alias_id, b.name, k.kept_id,
  (b.station_id = k.kept_id) AS is_kept FROM by_id b
  JOIN (SELECT name, min(station_id) AS kept_id FROM by_id GROUP BY name) k
  ON b.name IS NOT DISTINCT FROM k.name""")
STATION_CATALOG_SQL = _q("SELECT name, station_id, latitude, longitude FROM catalog")
PRICING_TRIPS_SQL = _q("SELECT ride_id, start_station_id, member_casual, s_ts AS started_at FROM pt")
PRICING_FUNNEL_SQL = _q("""
, k AS (SELECT count(*) AS k1,
    count(*) FILTER (WHERE start_station_id IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL) AS k2,
    (SELECT count(*) FROM pt) AS k3 FROM trips),
steps AS (SELECT 1 AS step_no, 'read' AS step, k1 AS kept, k1 AS prev FROM k UNION ALL
  SELECT 2, 'located', k2, k1 FROM k UNION ALL SELECT 3, 'known_station', k3, k2 FROM k)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(kept AS BIGINT) AS rows_kept,
  CAST(CASE WHEN step_no = 1 THEN 0 ELSE prev - kept END AS BIGINT) AS rows_removed,
  CASE WHEN step_no = 1 THEN 0.0::DOUBLE WHEN prev = 0 THEN NULL
       ELSE (prev - kept)::DOUBLE / prev::DOUBLE END AS share_removed
FROM steps""")
CRASH_STATION_PAIRS_SQL = _q("SELECT station_id, collision_id, distance_m FROM pairs")
CRASH_STATION_PAIRS_GROUND_SQL = _q("SELECT station_id, collision_id, distance_m FROM ground_pairs")
STATION_CRASH_EXPOSURE_SQL = _q("""SELECT station_id, accident_count, bike_accident_count, cyclist_injuries,
  total_injuries, bike_severity, severity_score, bike_accident_rate FROM exposure""")
LOCAL_RISK_SCORES_SQL = _q("SELECT station_id, local_risk_score FROM local_risk")
TRIP_END_LOCAL_RISK_SQL = _q("SELECT ride_id, start_station_id, end_station_id, end_local_risk FROM ends")
DESTINATION_RISK_SQL = _q("""SELECT station_id, local_risk_score, matched_trips, destination_risk_score,
  risk_score FROM dest2""")
STATION_RISK_SCORES_SQL = _q("SELECT * FROM station_risk")
DESTINATION_LIFT_SQL = _q("""SELECT avg(risk_score - local_risk_score) AS mean_lift,
  max(risk_score - local_risk_score) AS max_lift, min(risk_score - local_risk_score) AS min_lift,
  count(*) FILTER (WHERE risk_score - local_risk_score > 0.05::DOUBLE) AS raised,
  count(*) FILTER (WHERE risk_score - local_risk_score < -0.05::DOUBLE) AS lowered FROM station_risk""")
TOP_RISK_STATIONS_SQL = _q("""
, r AS (SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, station_id ASC) AS INTEGER) AS rank,
    station_id, name, risk_score, accident_count, bike_accident_count, cyclist_injuries, bike_severity
  FROM station_risk)
SELECT * FROM r WHERE rank <= 10""")
STATION_RISK_SUMMARY_SQL = _q("""
, s AS (SELECT 'local_risk_score' AS score, count(local_risk_score) AS count, avg(local_risk_score) AS mean,
    stddev_samp(local_risk_score) AS std, min(local_risk_score) AS min, max(local_risk_score) AS max
  FROM station_risk UNION ALL
  SELECT 'risk_score', count(risk_score), avg(risk_score), stddev_samp(risk_score), min(risk_score),
    max(risk_score) FROM station_risk)
SELECT s.score, s.count, s.mean, s.std, s.min, q.p25, q.p50, q.p75, s.max
FROM s JOIN sr_pct q ON s.score = q.score""")


def _histogram(source: str, col: str, count_name: str) -> str:
    return _q(f"""
, v AS (SELECT {col} AS v FROM {source} WHERE {col} IS NOT NULL),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
r1 AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5::DOUBLE ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5::DOUBLE ELSE hi0 END AS hi FROM r0),
rg AS (SELECT lo, hi, (hi - lo) / 30.0::DOUBLE AS w FROM r1),
ax AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)),
b AS (SELECT ax.bin, count(*) AS n FROM v, rg, ax
      WHERE v.v >= rg.lo + (ax.bin - 1) * rg.w AND (v.v < rg.lo + ax.bin * rg.w OR ax.bin = 30) GROUP BY 1)
SELECT ax.bin, rg.lo + (ax.bin - 1) * rg.w AS lower, rg.lo + ax.bin * rg.w AS upper,
  CAST(coalesce(b.n, 0) AS BIGINT) AS {count_name}
FROM ax CROSS JOIN rg LEFT JOIN b ON b.bin = ax.bin""")


STATION_RISK_HISTOGRAM_SQL = _histogram("station_risk", "risk_score", "stations")
RISK_THRESHOLDS_SQL = _q("""
, a AS (SELECT q.score, q.p25, q.p75, count(*) AS stations,
    count(*) FILTER (WHERE (CASE WHEN q.score = 'risk_score' THEN s.risk_score ELSE s.local_risk_score END)
                     > q.p75) AS above_p75
  FROM station_risk s, sr_pct q GROUP BY q.score, q.p25, q.p75)
SELECT score, stations, p25, p75, above_p75, above_p75::DOUBLE / stations::DOUBLE AS share_above FROM a""")
STATION_RISK_TIERS_SQL = _q("SELECT station_id, risk_score, tier, color FROM tiers2")
STATION_RISK_LAYER_SQL = _q("""SELECT s.station_id, s.name, s.latitude, s.longitude, s.risk_score,
  s.local_risk_score, s.destination_risk_score, s.accident_count, s.bike_accident_count, s.bike_severity,
  s.bike_accident_rate, t.tier, t.color, 6.0::DOUBLE + 10.0::DOUBLE * s.risk_score AS radius
  FROM station_risk s JOIN tiers2 t ON s.station_id = t.station_id
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL""")

# ---- pricing jobs ------------------------------------------------------------------------------

MEDIAN_TRIP_DURATIONS_SQL = _q("SELECT member_casual, is_total, rides, median_minutes FROM medians")
RIDER_MULTIPLIERS_SQL = _q("SELECT member_casual, median_minutes, rider_multiplier FROM rider")
TRIPS_WITH_STATION_RISK_SQL = _q("""SELECT ride_id, start_station_id, start_station_risk_score,
  start_bike_severity, start_bike_accident_rate FROM praw""")
TRIPS_WITH_MULTIPLIERS_SQL = _q("""SELECT ride_id, member_casual, hour_of_day, day_of_week,
  temporal_multiplier, rider_multiplier FROM praw""")
TRIP_RISK_SCORES_SQL = _q("SELECT ride_id, trip_risk_raw, trip_risk_score FROM priced")
TRIP_PRICING_SQL = _q("""SELECT ride_id, start_station_id, member_casual, hour_of_day, day_of_week,
  start_station_risk_score, temporal_multiplier, rider_multiplier, trip_risk_raw, trip_risk_score,
  premium_usd FROM priced""")
PREMIUM_GRID_SQL = _q("""SELECT hour_of_day, day_of_week, avg(premium_usd) AS avg_premium, count(*) AS trips
  FROM priced GROUP BY 1, 2""")
FACTOR_DECOMPOSITION_SQL = _q("SELECT * FROM factors")
DAYPART_COMPARISON_SQL = _q("""SELECT CASE WHEN hour_of_day < 10 THEN 'early' ELSE 'rest' END AS daypart,
  avg(avg_station_risk) AS avg_station_risk, avg(avg_temporal) AS avg_temporal, avg(avg_rider) AS avg_rider,
  avg(avg_premium) AS avg_premium, CAST(sum(trip_count) AS BIGINT) AS trip_count
  FROM factors WHERE hour_of_day IS NOT NULL GROUP BY 1""")
PREMIUM_SUMMARY_SQL = _q("""
, v AS (SELECT premium_usd AS v, row_number() OVER (ORDER BY premium_usd) - 1 AS r,
          count(*) OVER () AS n FROM priced WHERE premium_usd IS NOT NULL),
q AS (SELECT max(v) FILTER (WHERE r = floor(0.25::DOUBLE * (n - 1) + 0.5::DOUBLE)) AS p25,
             max(v) FILTER (WHERE r = floor(0.5::DOUBLE * (n - 1) + 0.5::DOUBLE)) AS p50,
             max(v) FILTER (WHERE r = floor(0.75::DOUBLE * (n - 1) + 0.5::DOUBLE)) AS p75 FROM v)
SELECT count(premium_usd) AS count, count(*) FILTER (WHERE premium_usd IS NULL) AS null_count,
  avg(premium_usd) AS mean, stddev_samp(premium_usd) AS std, min(premium_usd) AS min,
  (SELECT p25 FROM q) AS p25, (SELECT p50 FROM q) AS p50, (SELECT p75 FROM q) AS p75,
  max(premium_usd) AS max FROM priced""")
TRIP_SCORE_SUMMARY_SQL = _q("""SELECT avg(trip_risk_score) AS score_mean, stddev_samp(trip_risk_score) AS score_std,
  min(temporal_multiplier) AS temporal_min, max(temporal_multiplier) AS temporal_max,
  min(rider_multiplier) AS rider_min, max(rider_multiplier) AS rider_max FROM priced""")
PREMIUM_WEEK_MATRIX_SQL = _q(", pg AS (SELECT hour_of_day, day_of_week, avg(premium_usd) AS avg_premium "
                             "FROM priced GROUP BY 1, 2)\n"
                             + _week("avg_premium", "pg", "hour_of_day", "day_of_week"))
FACTOR_WEEK_MATRIX_SQL = _q("""
, st AS (SELECT hour_of_day, day_of_week, 'avg_station_risk' AS measure, avg_station_risk AS value FROM factors
  UNION ALL SELECT hour_of_day, day_of_week, 'avg_temporal', avg_temporal FROM factors
  UNION ALL SELECT hour_of_day, day_of_week, 'avg_rider', avg_rider FROM factors
  UNION ALL SELECT hour_of_day, day_of_week, 'avg_premium', avg_premium FROM factors)
""" + _week("value", "st", "hour_of_day", "day_of_week", "measure, "))
TIER_PREMIUM_SUMMARY_SQL = _q("""SELECT t.tier, p.member_casual, count(*) AS trips,
  avg(p.premium_usd) AS avg_premium, avg(p.trip_risk_score) AS avg_trip_risk_score,
  count(*)::DOUBLE / sum(count(*)) OVER () AS share_of_trips
  FROM priced p LEFT JOIN tiers2 t ON p.start_station_id = t.station_id GROUP BY 1, 2""")
PORTFOLIO_ECONOMICS_SQL = _q("""
, b AS (SELECT count(*) AS priced_trips, count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
    count(*) FILTER (WHERE member_casual = 'member') AS member_trips, avg(premium_usd) AS mean_premium,
    (SELECT count(DISTINCT source_archive) FROM trips) AS months FROM priced),
c AS (SELECT *, 6700.0::DOUBLE * 0.10::DOUBLE * 0.50::DOUBLE * 5000.0::DOUBLE AS total_losses FROM b),
d AS (SELECT *, total_losses / priced_trips AS expected_loss_per_trip FROM c),
e AS (SELECT *, expected_loss_per_trip / mean_premium AS implied_loss_ratio,
    casual_trips::DOUBLE / priced_trips AS casual_share,
    (casual_trips * 0.30::DOUBLE + member_trips * 0.10::DOUBLE) * 12.0::DOUBLE / months AS annual_insured FROM d),
f AS (SELECT *, annual_insured * mean_premium AS gwp, annual_insured * expected_loss_per_trip AS claims FROM e),
g AS (SELECT *, gwp * 0.10::DOUBLE + 200000.0::DOUBLE AS expenses, gwp * 0.20::DOUBLE AS partner_fee FROM f),
h AS (SELECT *, gwp - claims - expenses - partner_fee AS net FROM g)
SELECT priced_trips, casual_trips, member_trips, mean_premium, total_losses, expected_loss_per_trip,
  implied_loss_ratio, casual_share, annual_insured, gwp, claims, expenses, partner_fee, net,
  claims / gwp AS loss_ratio, (claims + expenses) / gwp AS combined_ratio, net / gwp AS margin FROM h""")
ADVERSE_SELECTION_STRESS_SQL = _q("""
, r AS (SELECT member_casual, trip_risk_raw, premium_usd,
    CASE member_casual WHEN 'casual' THEN 0.30::DOUBLE WHEN 'member' THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END AS rate,
    coalesce(6700.0::DOUBLE * 0.10::DOUBLE * 0.50::DOUBLE * 5000.0::DOUBLE * trip_risk_raw / nullif(sum(trip_risk_raw) OVER (), 0), 0) AS loss,
    count(*) OVER (PARTITION BY member_casual) AS n,
    count(*) OVER (PARTITION BY member_casual, trip_risk_raw) AS tied,
    count(*) OVER (PARTITION BY member_casual ORDER BY trip_risk_raw DESC) AS reached
  FROM priced WHERE trip_risk_raw IS NOT NULL),
w AS (SELECT 'even' AS scenario, rate AS w, premium_usd, loss FROM r
  UNION ALL SELECT 'riskiest', greatest(0, least(tied, rate * n - (reached - tied))) / tied, premium_usd, loss FROM r),
s AS (SELECT scenario, sum(w) * y AS insured_trips, sum(w * premium_usd) * y AS gwp, sum(w * loss) * y AS claims
  FROM w, (SELECT 12.0::DOUBLE / count(DISTINCT source_archive) AS y FROM trips) GROUP BY scenario, y),
c AS (SELECT *, gwp * 0.10::DOUBLE + 200000.0::DOUBLE AS expenses, gwp * 0.20::DOUBLE AS partner_fee FROM s)
SELECT *, gwp - claims - expenses - partner_fee AS net, claims / gwp AS loss_ratio,
  (claims + expenses) / gwp AS combined_ratio FROM c""")
PREMIUM_PRICE_LIST_SQL = _q("""
SELECT s.station_id, g.hour AS hour_of_day, g.dow AS day_of_week, r.member_casual,
  s.risk_score * g.temporal_multiplier * r.rider_multiplier AS trip_risk_raw,
  CASE WHEN r.rider_multiplier IS NOT NULL THEN least(greatest(floor((0.5::DOUBLE + 1.5::DOUBLE * CASE WHEN b.hi = b.lo
    THEN 0.0::DOUBLE ELSE (s.risk_score * g.temporal_multiplier * r.rider_multiplier - b.lo) / (b.hi - b.lo) END)
    * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE, 0.5::DOUBLE), 2.0::DOUBLE) END AS premium_usd
FROM station_risk s, tgrid g, rider r, pbounds b""")
PREMIUM_HISTOGRAM_SQL = _histogram("priced", "premium_usd", "trips")
TRIP_SCORE_QUARTILES_BY_RIDER_SQL = _q("""
, rq AS (SELECT member_casual, trip_risk_score AS v,
    row_number() OVER (PARTITION BY member_casual ORDER BY trip_risk_score) - 1 AS r,
    count(*) OVER (PARTITION BY member_casual) AS n FROM priced WHERE trip_risk_score IS NOT NULL)
SELECT member_casual, max(n) AS rides, {lin:p25:0.25}, {lin:p50:0.5}, {lin:p75:0.75}
FROM rq GROUP BY member_casual""")
TRIP_SCORE_QUARTILES_BY_RIDER_SQL = _expand(TRIP_SCORE_QUARTILES_BY_RIDER_SQL)


def _density(source: str, col: str, where: str = "") -> str:
    return _q(f"""
, v AS (SELECT member_casual AS g, {col}::DOUBLE AS v FROM {source}
        WHERE member_casual IN ('casual', 'member') AND {col} IS NOT NULL {where}),
s AS (SELECT g, count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx FROM v GROUP BY g),
s2 AS (SELECT g, n, sd * pow(n::DOUBLE, -0.2::DOUBLE) AS h, mn - 0.5::DOUBLE * (mx - mn) AS lo,
         mx + 0.5::DOUBLE * (mx - mn) AS hi FROM s WHERE n >= 2 AND sd > 0),
s3 AS (SELECT *, (hi - lo) / 999.0::DOUBLE AS step FROM s2),
pts AS (SELECT s3.*, CAST(p.range AS INTEGER) AS point,
          CASE WHEN p.range = 1000 THEN hi ELSE lo + (p.range - 1)::DOUBLE * step END AS x
        FROM s3, range(1, 1001) p)
SELECT pts.g AS member_casual, pts.point, pts.x,
  sum(exp(-0.5::DOUBLE * ((pts.x - v.v) / pts.h) * ((pts.x - v.v) / pts.h)))
    / (pts.n::DOUBLE * pts.h * sqrt(2.0::DOUBLE * pi())) AS density
FROM pts JOIN v ON v.g = pts.g GROUP BY pts.g, pts.point, pts.x, pts.n, pts.h""")


DURATION_DENSITY_BY_RIDER_SQL = _density("pt", "dur", "AND dur BETWEEN 0.0::DOUBLE AND 60.0::DOUBLE")
PREMIUM_DENSITY_BY_RIDER_SQL = _density("priced", "premium_usd")
TRIP_SCORE_DENSITY_BY_RIDER_SQL = _density("priced", "trip_risk_score")

LANDED_TRIPS_SQL = _q("""SELECT ride_id, rideable_type, s_ts AS started_at, e_ts AS ended_at,
  start_station_name, start_station_id, end_station_name, end_station_id, start_lat, start_lng,
  end_lat, end_lng, member_casual, source_archive, source_member,
  CAST(year(s_ts) AS INTEGER) AS start_year, CAST(month(s_ts) AS INTEGER) AS start_month FROM tp""")


def _haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(sin((radians({lat2}) - radians({lat1})) / 2) * sin((radians({lat2}) - radians({lat1})) / 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * sin((radians({lon2}) - radians({lon1})) / 2) * sin((radians({lon2}) - radians({lon1})) / 2))")
    return (f"(2.0::DOUBLE * 6371.0::DOUBLE * asin(sqrt(CASE WHEN {a} > 1.0::DOUBLE THEN 1.0::DOUBLE"
            f" ELSE {a} END)))")


ACCIDENT_PROXIMAL_LABELS_SQL = _q(f"""
, lr AS (SELECT row_number() OVER () AS rid, ride_id, s_ts, e_ts, start_lat, start_lng, end_lat, end_lng
         FROM tp WHERE s_ts <= e_ts AND start_lat IS NOT NULL AND start_lng IS NOT NULL),
bc AS (SELECT collision_id, cdt, latitude, longitude FROM bike
       WHERE cdt IS NOT NULL AND latitude <> 0 AND longitude <> 0),
near AS (
  SELECT lr.rid, count(DISTINCT bc.collision_id) AS n FROM lr, bc
  WHERE bc.cdt >= lr.s_ts - INTERVAL 30 MINUTE AND bc.cdt <= lr.e_ts + INTERVAL 30 MINUTE
    AND (1000.0::DOUBLE * {_haversine_km("bc.latitude", "bc.longitude", "lr.start_lat", "lr.start_lng")}
           <= 250.0::DOUBLE
         OR (lr.end_lat IS NOT NULL AND lr.end_lng IS NOT NULL AND 1000.0::DOUBLE
             * {_haversine_km("bc.latitude", "bc.longitude", "lr.end_lat", "lr.end_lng")} <= 250.0::DOUBLE))
  GROUP BY lr.rid)
SELECT lr.ride_id, CAST(coalesce(near.n, 0) > 0 AS INTEGER) AS accident_proximal,
  CAST(coalesce(near.n, 0) AS BIGINT) AS near_crashes
FROM lr LEFT JOIN near ON lr.rid = near.rid""")

STATION_PREMIUM_MONITOR_SQL = _q("""SELECT p.start_station_id AS station_id, t.tier, t.risk_score,
  count(*) AS priced_trips,
  avg(CASE WHEN p.member_casual IS NULL THEN NULL WHEN p.member_casual = 'casual' THEN 1.0::DOUBLE
           ELSE 0.0::DOUBLE END) AS casual_share,
  avg(p.premium_usd) AS avg_premium, sum(p.premium_usd) AS total_premium,
  avg(p.trip_risk_score) AS avg_trip_risk_score
FROM priced p LEFT JOIN tiers2 t ON p.start_station_id = t.station_id
GROUP BY p.start_station_id, t.tier, t.risk_score""")

MONTHLY_BUSINESS_CASE_SQL = _q("""
, b AS (SELECT source_archive, count(*) AS priced_trips,
    count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
    count(*) FILTER (WHERE member_casual = 'member') AS member_trips, avg(premium_usd) AS mean_premium,
    1 AS months FROM priced GROUP BY source_archive),
c AS (SELECT *, 6700.0::DOUBLE * 0.10::DOUBLE * 0.50::DOUBLE * 5000.0::DOUBLE AS total_losses FROM b),
d AS (SELECT *, total_losses / (priced_trips * 12.0::DOUBLE) AS expected_loss_per_trip FROM c),
e AS (SELECT *, expected_loss_per_trip / mean_premium AS implied_loss_ratio,
    casual_trips::DOUBLE / priced_trips AS casual_share,
    (casual_trips * 0.30::DOUBLE + member_trips * 0.10::DOUBLE) * 12.0::DOUBLE / months AS annual_insured FROM d),
f AS (SELECT *, annual_insured * mean_premium AS gwp, annual_insured * expected_loss_per_trip AS claims FROM e),
g AS (SELECT *, gwp * 0.10::DOUBLE + 200000.0::DOUBLE AS expenses, gwp * 0.20::DOUBLE AS partner_fee FROM f),
h AS (SELECT *, gwp - claims - expenses - partner_fee AS net FROM g)
SELECT source_archive, priced_trips, casual_trips, member_trips, mean_premium, total_losses,
  expected_loss_per_trip, implied_loss_ratio, casual_share, annual_insured, gwp, claims, expenses,
  partner_fee, net, claims / gwp AS loss_ratio, (claims + expenses) / gwp AS combined_ratio,
  net / gwp AS margin FROM h""")


def _fitted_on(source: str) -> str:
    """The shared stages with every read of the rides taken from ``source`` instead."""
    assert STAGES.lstrip().startswith("WITH")
    return STAGES.lstrip()[len("WITH"):].replace("FROM trips", f"FROM {source}")


_QUOTE_TRIPS = rf"""
  CASE WHEN regexp_full_match(q.started_at, '{_ISO}')
       THEN try_cast(replace(q.started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts"""

QUOTE_WITH_SAVED_FACTORS_SQL = f"""
WITH
fit_trips AS (SELECT * FROM trips
  WHERE TRY_CAST(regexp_extract(source_archive, '^[0-9]{{4}}([0-9]{{2}})', 1) AS INTEGER) BETWEEN 1 AND 6),
quote_trips AS (SELECT * FROM trips
  WHERE TRY_CAST(regexp_extract(source_archive, '^[0-9]{{4}}([0-9]{{2}})', 1) AS INTEGER) BETWEEN 7 AND 12),
{_fitted_on("fit_trips")},
qp AS (SELECT q.*, {_QUOTE_TRIPS} FROM quote_trips q
  WHERE q.start_station_id IS NOT NULL AND q.start_lat IS NOT NULL AND q.start_lng IS NOT NULL
    AND q.start_station_id IN (SELECT station_id FROM station_risk)),
qraw AS (
  SELECT qp.ride_id, qp.start_station_id, qp.member_casual,
    CAST(hour(qp.s_ts) AS INTEGER) AS hour_of_day, CAST(isodow(qp.s_ts) AS INTEGER) AS day_of_week,
    sr.risk_score AS start_station_risk_score,
    CASE WHEN qp.s_ts IS NULL THEN 1.0::DOUBLE ELSE g.temporal_multiplier END AS temporal_multiplier,
    r.rider_multiplier
  FROM qp JOIN station_risk sr ON sr.station_id = qp.start_station_id
  LEFT JOIN tgrid g ON g.hour = hour(qp.s_ts) AND g.dow = isodow(qp.s_ts)
  LEFT JOIN rider r ON r.member_casual IS NOT DISTINCT FROM qp.member_casual),
qraw2 AS (SELECT *, start_station_risk_score * temporal_multiplier * rider_multiplier AS trip_risk_raw FROM qraw),
qscored AS (
  SELECT q.*, CASE WHEN q.trip_risk_raw IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0::DOUBLE
                   ELSE (q.trip_risk_raw - b.lo) / (b.hi - b.lo) END AS trip_risk_score
  FROM qraw2 q, pbounds b)
SELECT ride_id, start_station_id, member_casual, hour_of_day, day_of_week, start_station_risk_score,
  temporal_multiplier, rider_multiplier, trip_risk_raw, trip_risk_score,
  CASE WHEN trip_risk_score IS NULL THEN NULL ELSE
    least(greatest(floor((0.5::DOUBLE + 1.5::DOUBLE * trip_risk_score) * 100.0::DOUBLE + 0.5::DOUBLE)
                   / 100.0::DOUBLE, 0.5::DOUBLE), 2.0::DOUBLE) END AS premium_usd
FROM qscored"""

STATION_RISK_SCORES_GROUND_SQL = _q("SELECT * FROM station_risk").replace(
    "FROM pairs p JOIN scoring s", "FROM ground_pairs p JOIN scoring s")

CORRIDOR_RISK_SQL = _q(f"""
, spots AS (SELECT station_id, latitude AS lat, longitude AS lng, 6378137.0::DOUBLE * radians(longitude) AS x,
    6378137.0::DOUBLE * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
  FROM catalog WHERE latitude <> 0 AND longitude <> 0),
ridden AS (SELECT t.start_station_id AS s, t.end_station_id AS e, count(*) AS n,
    any_value(a.x) AS ax, any_value(a.y) AS ay, any_value(b.x) AS bx, any_value(b.y) AS b_y,
    any_value({_haversine_km("a.lat", "a.lng", "b.lat", "b.lng")}) AS km
  FROM trips t JOIN spots a ON a.station_id = t.start_station_id JOIN spots b ON b.station_id = t.end_station_id
  WHERE t.start_station_id <> t.end_station_id GROUP BY 1, 2),
struck AS (SELECT collision_id, x, y FROM cm WHERE collision_id IN (SELECT collision_id FROM bike)),
onto AS (SELECT s, e, x, y, ax, ay, bx, b_y, CASE WHEN ax = bx AND ay = b_y THEN 0.0::DOUBLE ELSE greatest(0.0::DOUBLE,
    least(1.0::DOUBLE, ((x - ax) * (bx - ax) + (y - ay) * (b_y - ay)) / ((bx - ax) ** 2 + (b_y - ay) ** 2))) END AS t
  FROM ridden, struck),
close_by AS (SELECT s, e, count(*) AS n FROM onto
  WHERE sqrt((x - ax - t * (bx - ax)) ** 2 + (y - ay - t * (b_y - ay)) ** 2) < 250 GROUP BY 1, 2)
SELECT r.s AS start_station_id, r.e AS end_station_id, r.n AS trips, coalesce(h.n, 0) AS corridor_bike_crashes,
  km AS length_km, coalesce(h.n, 0) / nullif(km, 0) AS crashes_per_km
FROM ridden r LEFT JOIN close_by h ON h.s = r.s AND h.e = r.e""")


def _with_late_reports(sql: str) -> str:
    """``sql`` on the collisions and late reports together; a late report replaces the row with its id."""
    return sql.replace("WITH\n", """WITH crashes AS (
  SELECT * FROM main.crashes WHERE collision_id NOT IN (SELECT collision_id FROM late_crashes)
  UNION ALL SELECT * FROM late_crashes),
""", 1)


LABEL_SENSITIVITY_SQL = _with_late_reports(_q(f"""
, lr AS (SELECT row_number() OVER () AS rid, s_ts, e_ts, start_lat, start_lng, end_lat, end_lng
         FROM tp WHERE s_ts <= e_ts AND start_lat IS NOT NULL AND start_lng IS NOT NULL),
near AS (SELECT rid, greatest(epoch_us(s_ts) - epoch_us(cdt), epoch_us(cdt) - epoch_us(e_ts)) / 6e7 AS lag,
    1000 * least({_haversine_km("latitude", "longitude", "start_lat", "start_lng")},
      CASE WHEN end_lat IS NOT NULL AND end_lng IS NOT NULL
        THEN {_haversine_km("latitude", "longitude", "end_lat", "end_lng")} END) AS metres
  FROM lr JOIN bike ON cdt BETWEEN s_ts - INTERVAL 60 MINUTE AND e_ts + INTERVAL 60 MINUTE)
SELECT r AS radius_m, w AS window_min, (SELECT count(*) FROM lr) AS rides, count(DISTINCT rid) AS labelled_rides,
  count(DISTINCT rid) / nullif((SELECT count(*) FROM lr), 0) AS labelled_share
FROM (SELECT unnest([100, 250, 500]) AS r), (SELECT unnest([15, 30, 60]) AS w)
LEFT JOIN near ON metres <= r AND lag <= w GROUP BY r, w"""))


# ---- studies -----------------------------------------------------------------------------------

def _in_years(sql: str, test: str) -> str:
    """``sql`` with crashes of the years that pass ``test`` in place of 2025."""
    return "(" + sql.replace("year(cdate) = 2025", f"year(cdate) {test}") + ")"


def _backtest(year: int) -> str:
    # Equal scores differ in their last bits, so they are compared at 12 decimals.
    rounded = STATION_RISK_TIERS_SQL.replace("score, risk_score AS v", "score, round(risk_score, 12) AS v")
    tiers = _in_years(rounded.replace("s.risk_score <", "round(s.risk_score, 12) <"), f"= {year}")
    later = _in_years(STATION_CRASH_EXPOSURE_SQL, f"= {year + 1}")
    return f"""SELECT CAST({year} AS INTEGER) AS score_year, tier, count(*) AS stations,
  CAST(sum(bike_accident_count) AS BIGINT) AS later_bike_crashes,
  sum(bike_accident_count) / nullif(sum(sum(bike_accident_count)) OVER (), 0)::DOUBLE AS later_share,
  sum(bike_accident_count) / count(*)::DOUBLE AS crashes_per_station
FROM {tiers} JOIN {later} USING (station_id) GROUP BY tier"""


STATION_RISK_BACKTEST_SQL = f"({_backtest(2023)}) UNION ALL ({_backtest(2024)})"

RIDING_HOUR_CRASH_RATES_SQL = _q("""
, ridden AS (
  SELECT hour(h) AS hour, isodow(h) AS dow,
    sum(epoch_us(least(e_ts, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s_ts, h))) / 3.6e9::DOUBLE AS ride_hours
  FROM (SELECT s_ts, e_ts, unnest(generate_series(date_trunc('hour', s_ts), e_ts, INTERVAL 1 HOUR)) AS h
        FROM tpd WHERE dur BETWEEN 1.0::DOUBLE AND 180.0::DOUBLE)
  GROUP BY 1, 2),
rated AS (SELECT g.*, coalesce(r.ride_hours, 0.0::DOUBLE) AS ride_hours FROM tgrid g LEFT JOIN ridden r USING (hour, dow))
SELECT hour, dow, ride_hours, accident_count, temporal_multiplier,
  (accident_count / nullif(ride_hours, 0)) / nullif(sum(accident_count) OVER () / nullif(sum(ride_hours) OVER (), 0), 0)
    AS rate_multiplier
FROM rated""")

STATION_HOUR_PRICING_SQL = _q(f"""
, any_bike AS {_in_years(_q("SELECT collision_id, chour FROM bike WHERE chour IS NOT NULL"), "> 0")},
near_bike AS (SELECT station_id, chour FROM {_in_years(CRASH_STATION_PAIRS_SQL, "> 0")} JOIN any_bike USING (collision_id)),
share AS (SELECT chour, count(*) / (SELECT count(*) FROM any_bike)::DOUBLE AS part FROM any_bike GROUP BY chour),
own AS (SELECT station_id, chour, count(*) AS n FROM near_bike GROUP BY ALL),
whole AS (SELECT station_id, count(*) AS n FROM near_bike GROUP BY ALL),
joint AS (
  SELECT p.*, coalesce((coalesce(o.n, 0) + 20 * s.part) / (coalesce(w.n, 0) + 20) / s.part, 1.0::DOUBLE) AS station_factor
  FROM priced p LEFT JOIN share s ON s.chour = p.hour_of_day LEFT JOIN whole w ON w.station_id = p.start_station_id
  LEFT JOIN own o ON o.station_id = p.start_station_id AND o.chour = p.hour_of_day),
joint_ends AS (SELECT min(trip_risk_raw * station_factor) AS lo, max(trip_risk_raw * station_factor) AS hi FROM joint)
SELECT start_station_id, hour_of_day, count(*) AS trips, max(station_factor) AS station_factor,
  avg(0.5 + 1.5 * trip_risk_score) AS avg_premium,
  avg(0.5 + 1.5 * CASE WHEN trip_risk_raw IS NULL THEN NULL WHEN hi = lo THEN 0
                       ELSE (trip_risk_raw * station_factor - lo) / (hi - lo) END) AS avg_joint_premium
FROM joint, joint_ends GROUP BY start_station_id, hour_of_day""")
