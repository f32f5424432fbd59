"""Matching jobs over a data folder holding ``drivers`` and ``riders`` (and ``scoring_profiles``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmatch import profile as P
from fleetmatch.operators import matching as M
from fleetmatch.sources.tables import read_drivers, read_profiles, read_riders, read_table

BATCH_COLUMNS = [
    "rider_id",
    "rank",
    "driver_id",
    "driver_name",
    "vehicle_type",
    "rating",
    "distance_km",
    "match_score",
    "traffic_zone",
]

SERVICE_COLUMNS = [
    "rider_id",
    "rider_location",
    "rider_lat",
    "rider_lon",
    "preferred_vehicle",
    "urgency",
    "driver_id",
    "driver_location",
    "driver_lat",
    "driver_lon",
    "vehicle_type",
    "rating",
    "traffic_zone",
    "distance_km",
    "match_score",
    "rank",
]

# Largest number of scoring profiles read back to the driver to build one plan per profile.
MAX_PROFILES = 10_000


def batch_matches(drivers: DataFrame, riders: DataFrame, prof: P.ScoringProfile) -> DataFrame:
    """Top-N matches in the batch layout: one row per (rider_id, rank)."""
    m = M.match(drivers, riders, prof)
    return m.select(
        F.col("rider_id"),
        F.col("rank").cast("int"),
        "driver_id",
        F.col("name").alias("driver_name"),
        "vehicle_type",
        "rating",
        F.col("distance_out").alias("distance_km"),
        F.col("score_out").alias("match_score"),
        "traffic_zone",
    )


def dashboard_matches(drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Dashboard rules: no cut-off, rounded values, with the rider's preference and urgency."""
    m = M.match(drivers, riders, P.DASHBOARD, rider_details=True)
    return m.select(
        "rider_id",
        F.col("rank").cast("int"),
        "driver_id",
        F.col("name").alias("driver_name"),
        "vehicle_type",
        "rating",
        F.col("distance_out").alias("distance_km"),
        F.col("score_out").alias("match_score"),
        "traffic_zone",
        "preferred_vehicle",
        "urgency",
    )


def service_matches(drivers: DataFrame, riders: DataFrame, top_n: int = 3) -> DataFrame:
    """Service rules: defaults, no cut-off, truncated values, 16 columns."""
    m = M.match(drivers, riders, P.SERVICE, top_n=top_n, rider_details=True)
    return m.select(
        "rider_id",
        "rider_location",
        "rider_lat",
        "rider_lon",
        "preferred_vehicle",
        "urgency",
        "driver_id",
        "driver_location",
        "driver_lat",
        "driver_lon",
        "vehicle_type",
        "rating",
        "traffic_zone",
        F.col("distance_out").alias("distance_km"),
        F.col("score_out").alias("match_score"),
        F.col("rank").cast("int"),
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per exact profile_name, the version with the latest updated_at."""
    latest = profiles.groupBy("profile_name").agg(F.max("updated_at").alias("updated_at"))
    return profiles.join(latest, ["profile_name", "updated_at"]).dropDuplicates(["profile_name"])


def custom_matches(drivers: DataFrame, riders: DataFrame, profiles: DataFrame) -> DataFrame:
    """One matching per scoring profile, unioned; settings become literals of each plan.

    The settings table is small by nature; it is read back to build the plans,
    after checking that it stays under ``MAX_PROFILES`` rows.
    """
    chosen = latest_profiles(profiles)
    rows = chosen.limit(MAX_PROFILES + 1).collect()
    if len(rows) > MAX_PROFILES:
        raise ValueError(f"more than {MAX_PROFILES} scoring profiles")
    d = drivers
    parts = []
    for row in sorted(rows, key=lambda r: r["profile_name"]):
        prof = P.custom_profile(
            row["profile_name"],
            row["max_distance_km"],
            row["top_n"],
            row["vehicle_match_bonus"],
            row["max_rating_bonus"],
            row["traffic_weights"].asDict() if row["traffic_weights"] is not None else None,
            row["urgency_weights"].asDict() if row["urgency_weights"] is not None else None,
        )
        m = M.match(d, riders, prof)
        parts.append(
            m.select(
                F.lit(row["profile_name"]).alias("profile_name"),
                "rider_id",
                F.col("rank").cast("int"),
                "driver_id",
                "distance_km",
                F.col("score_out").alias("match_score"),
            )
        )
    if not parts:
        schema = "profile_name string, rider_id bigint, rank int, driver_id bigint, distance_km double, match_score double"
        return drivers.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


# -- jobs over a data folder --------------------------------------------------------------


def match_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's three best available drivers within 50 km under the radius rules."""
    return batch_matches(read_drivers(spark, data_dir), read_riders(spark, data_dir), P.RADIUS)


def dense_area_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius matching within one dense metro, whose fleet and riders are tables of their own."""
    return batch_matches(read_table(spark, data_dir, "metro_drivers"), read_table(spark, data_dir, "metro_riders"), P.RADIUS)


def match_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three within 50 km with substring labels and a missing rating worth zero."""
    return batch_matches(read_drivers(spark, data_dir), read_riders(spark, data_dir), P.LENIENT)


def match_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three per rider with no cut-off, dashboard rules, values rounded half up."""
    return dashboard_matches(read_drivers(spark, data_dir), read_riders(spark, data_dir))


def match_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service matching: defaults, no cut-off, 100/30/25 points, truncated values."""
    return service_matches(read_drivers(spark, data_dir), read_riders(spark, data_dir))


def match_custom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching once per operator-edited scoring profile (its latest version)."""
    return custom_matches(read_drivers(spark, data_dir), read_riders(spark, data_dir), read_profiles(spark, data_dir))


# -- reference SQL (DuckDB dialect) over views named after the tables ------------------------

_VALID = """{t}.{c} IS NOT NULL AND len({t}.{c}) = 2 AND {t}.{c}[1] IS NOT NULL AND {t}.{c}[2] IS NOT NULL
  AND NOT isnan({t}.{c}[1]) AND NOT isnan({t}.{c}[2])
  AND {t}.{c}[1] BETWEEN -90 AND 90 AND {t}.{c}[2] BETWEEN -180 AND 180"""

_HAVERSINE = """2 * 6371.0 * asin(sqrt(least(1.0,
  pow(sin(radians(r.location[1] - d.location[1]) / 2), 2)
  + cos(radians(d.location[1])) * cos(radians(r.location[1]))
  * pow(sin(radians(r.location[2] - d.location[2]) / 2), 2))))"""

# Brute-force radius matching: every rider against every available driver, then the 50 km cut.
MATCH_RADIUS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM drivers d WHERE driver_id IS NOT NULL AND {_VALID.format(t='d', c='location')}),
r AS (SELECT DISTINCT * FROM riders r WHERE rider_id IS NOT NULL AND {_VALID.format(t='r', c='location')}),
p AS (
  SELECT r.rider_id, d.driver_id, d.name AS driver_name, d.vehicle_type, d.rating, d.traffic_zone,
         {_HAVERSINE} AS distance_km, r.preferred_vehicle, r.urgency
  FROM r, d WHERE d.status = 'available'),
s AS (
  SELECT *, (50.0 - distance_km / 50.0 * 50.0
             + CASE WHEN lower(preferred_vehicle) = lower(vehicle_type) THEN 30.0 ELSE 0.0 END
             + CASE WHEN rating IS NULL OR isnan(rating) THEN NULL ELSE rating / 5.0 * 20.0 END)
            * CASE WHEN lower(traffic_zone) = 'low' THEN 1.0 WHEN lower(traffic_zone) = 'high' THEN 0.75 ELSE 0.9::DOUBLE END
            * CASE WHEN lower(urgency) = 'high' THEN 1.3::DOUBLE WHEN lower(urgency) = 'low' THEN 0.8::DOUBLE ELSE 1.0 END
            AS match_score
  FROM p WHERE distance_km <= 50.0),
k AS (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY match_score DESC NULLS LAST, driver_id) AS rank FROM s)
SELECT rider_id, CAST(rank AS INTEGER) AS rank, driver_id, driver_name, vehicle_type, rating, distance_km,
       match_score, traffic_zone
FROM k WHERE rank <= 3
"""

_FIRST_HIT_T = """CASE WHEN contains(lower(traffic_zone), 'low') THEN 1.0 WHEN contains(lower(traffic_zone), 'medium') THEN 0.9::DOUBLE
  WHEN contains(lower(traffic_zone), 'high') THEN 0.75 ELSE 0.9::DOUBLE END"""
_FIRST_HIT_U = """CASE WHEN contains(lower(urgency), 'high') THEN 1.3::DOUBLE WHEN contains(lower(urgency), 'medium') THEN 1.0
  WHEN contains(lower(urgency), 'low') THEN 0.8::DOUBLE ELSE 1.0 END"""
_NON_EMPTY_V = """CASE WHEN preferred_vehicle <> '' AND vehicle_type <> '' AND lower(preferred_vehicle) = lower(vehicle_type)
  THEN 30.0 ELSE 0.0 END"""

# Brute-force dashboard matching: every rider against every available driver, no cut-off, rounded values.
MATCH_DASHBOARD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM drivers d WHERE driver_id IS NOT NULL AND {_VALID.format(t='d', c='location')}),
r AS (SELECT DISTINCT * FROM riders r WHERE rider_id IS NOT NULL AND {_VALID.format(t='r', c='location')}),
p AS (
  SELECT r.rider_id, d.driver_id, d.name AS driver_name, d.vehicle_type, d.rating, d.traffic_zone,
         {_HAVERSINE} AS distance_km, r.preferred_vehicle, r.urgency
  FROM r, d WHERE d.status IS NULL OR d.status = '' OR lower(d.status) = 'available'),
s AS (
  SELECT *, floor(((greatest(0.0, 50.0 - least(distance_km, 50.0) / 50.0 * 50.0) + {_NON_EMPTY_V}
             + CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating / 5.0 * 20.0 END)
            * {_FIRST_HIT_T} * {_FIRST_HIT_U}) * 100 + 0.5) / 100 AS match_score,
         floor(distance_km * 100 + 0.5) / 100 AS distance_r
  FROM p),
k AS (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY match_score DESC NULLS LAST, driver_id) AS rank FROM s)
SELECT rider_id, CAST(rank AS INTEGER) AS rank, driver_id, driver_name, vehicle_type, rating, distance_r AS distance_km,
       match_score, traffic_zone, preferred_vehicle, urgency
FROM k WHERE rank <= 3
"""

# Brute-force service matching: defaults, no cut-off, 100/30/25 points, truncated values.
MATCH_SERVICE_SQL = f"""
WITH d0 AS (SELECT DISTINCT * FROM drivers d WHERE driver_id IS NOT NULL AND {_VALID.format(t='d', c='location')}),
d AS (SELECT driver_id, location, vehicle_type,
             CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,
             coalesce(status, 'available') AS status, coalesce(traffic_zone, 'medium') AS traffic_zone FROM d0),
r0 AS (SELECT DISTINCT * FROM riders r WHERE rider_id IS NOT NULL AND {_VALID.format(t='r', c='location')}),
r AS (SELECT rider_id, location, coalesce(preferred_vehicle, 'Any') AS preferred_vehicle,
             coalesce(urgency, 'medium') AS urgency FROM r0),
p AS (
  SELECT r.rider_id, r.location AS rider_location, r.preferred_vehicle, r.urgency, d.driver_id,
         d.location AS driver_location, d.vehicle_type, d.rating, d.traffic_zone,
         trunc({_HAVERSINE} * 100) / 100 AS t
  FROM r, d WHERE lower(d.status) = 'available'),
s AS (
  SELECT *, trunc(((greatest(0.0, 100.0 - least(t, 50.0) / 50.0 * 100.0) + {_NON_EMPTY_V}
             + CASE WHEN rating = 0 THEN 10.0 ELSE rating / 5.0 * 25.0 END)
            * {_FIRST_HIT_T} * {_FIRST_HIT_U}) * 100) / 100 AS match_score
  FROM p),
k AS (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY match_score DESC NULLS LAST, driver_id) AS rank FROM s)
SELECT rider_id, rider_location, rider_location[1] AS rider_lat, rider_location[2] AS rider_lon, preferred_vehicle,
       urgency, driver_id, driver_location, driver_location[1] AS driver_lat, driver_location[2] AS driver_lon,
       vehicle_type, rating, traffic_zone, t AS distance_km, match_score, CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 3
"""

# Brute-force lenient matching: substring labels, NULL preference read as '', missing rating worth 0.
MATCH_LENIENT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM drivers d WHERE driver_id IS NOT NULL AND {_VALID.format(t='d', c='location')}),
r AS (SELECT DISTINCT * FROM riders r WHERE rider_id IS NOT NULL AND {_VALID.format(t='r', c='location')}),
p AS (
  SELECT r.rider_id, d.driver_id, d.name AS driver_name, d.vehicle_type, d.rating, d.traffic_zone,
         {_HAVERSINE} AS distance_km, r.preferred_vehicle, r.urgency
  FROM r, d WHERE d.status = 'available'),
s AS (
  SELECT *, (50.0 - distance_km / 50.0 * 50.0
             + CASE WHEN lower(coalesce(preferred_vehicle, '')) = lower(vehicle_type) THEN 30.0 ELSE 0.0 END
             + CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating / 5.0 * 20.0 END)
            * CASE WHEN contains(lower(traffic_zone), 'low') THEN 1.0 WHEN contains(lower(traffic_zone), 'high') THEN 0.75
                   ELSE 0.9::DOUBLE END
            * CASE WHEN contains(lower(urgency), 'high') THEN 1.3::DOUBLE WHEN contains(lower(urgency), 'low') THEN 0.8::DOUBLE
                   ELSE 1.0 END AS match_score
  FROM p WHERE distance_km <= 50.0),
k AS (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY match_score DESC NULLS LAST, driver_id) AS rank FROM s)
SELECT rider_id, CAST(rank AS INTEGER) AS rank, driver_id, driver_name, vehicle_type, rating, distance_km,
       match_score, traffic_zone
FROM k WHERE rank <= 3
"""
