"""Reference SQL (DuckDB dialect, views named after the tables) stating what the input reports return.

Tests run each statement and compare it with the Spark job of the same name.
"""

FLEET_BY_VEHICLE_SQL = "SELECT vehicle_type, count(*) AS driver_count FROM drivers GROUP BY vehicle_type"

RATING_BY_VEHICLE_SQL = """
SELECT vehicle_type, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating
FROM drivers GROUP BY vehicle_type"""

AVAILABLE_BY_ZONE_SQL = """
SELECT traffic_zone, count(*) AS driver_count FROM drivers WHERE status = 'available' GROUP BY traffic_zone"""

RIDERS_BY_URGENCY_SQL = "SELECT urgency, count(*) AS rider_count FROM riders GROUP BY urgency"

URGENCY_LEVELS_SQL = """
WITH l AS (SELECT CASE WHEN contains(lower(coalesce(nullif(urgency, ''), 'medium')), 'high') THEN 'high'
                       WHEN contains(lower(coalesce(nullif(urgency, ''), 'medium')), 'low') THEN 'low'
                       ELSE 'medium' END AS level FROM riders),
k AS (SELECT * FROM (VALUES ('high'), ('medium'), ('low')) t(level))
SELECT k.level, count(l.level) AS rider_count FROM k LEFT JOIN l USING (level) GROUP BY k.level"""

RIDERS_BY_PREFERENCE_SQL = """
SELECT coalesce(nullif(preferred_vehicle, ''), 'Any') AS preferred_vehicle, count(*) AS rider_count
FROM riders GROUP BY 1"""

RATING_HISTOGRAM_SQL = """
WITH s AS (SELECT CAST(floor(rating) AS INTEGER) AS stars FROM drivers
           WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating < 6),
k AS (SELECT * FROM range(1, 6) t(stars))
SELECT CAST(k.stars AS INTEGER) AS stars, count(s.stars) AS driver_count FROM k LEFT JOIN s ON s.stars = k.stars
GROUP BY k.stars"""

FILTER_AVAILABLE_SQL = """
SELECT driver_id, status, coalesce(status = 'available', false) AS available_radius,
       coalesce(status IS NULL OR status = '' OR lower(status) = 'available', false) AS available_dashboard,
       coalesce(status IS NULL OR lower(status) = 'available', false) AS available_service
FROM drivers"""

SUPPLY_DEMAND_SQL = """
WITH s AS (SELECT lower(vehicle_type) AS label, count(*) AS available_drivers FROM drivers
           WHERE status = 'available' AND vehicle_type IS NOT NULL AND vehicle_type <> '' GROUP BY 1),
d AS (SELECT lower(preferred_vehicle) AS label, count(*) AS riders FROM riders
      WHERE preferred_vehicle IS NOT NULL AND preferred_vehicle <> '' GROUP BY 1)
SELECT coalesce(s.label, d.label) AS label, coalesce(available_drivers, 0) AS available_drivers,
       coalesce(riders, 0) AS riders
FROM s FULL OUTER JOIN d ON s.label = d.label"""

VALIDATE_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM ride_requests)
SELECT request_id,
  CASE WHEN rider_id IS NULL OR rider_id = 0 THEN 'missing_id'
       WHEN location IS NULL OR len(location) <> 2 THEN 'bad_location'
       WHEN location[1] IS NULL OR location[2] IS NULL OR isnan(location[1]) OR isnan(location[2]) THEN 'bad_coordinates'
       WHEN NOT (location[1] BETWEEN -90 AND 90) OR NOT (location[2] BETWEEN -180 AND 180) THEN 'out_of_range'
  END AS reason
FROM d"""


def _over(matches_sql: str, body: str) -> str:
    return f"WITH m AS ({matches_sql})\n{body}"


def match_report_sql() -> dict[str, str]:
    """Reports over matches, stated over the brute-force matching SQL of their rule set."""
    from fleetmatch.plans.matching import MATCH_DASHBOARD_SQL, MATCH_RADIUS_SQL

    h = "CAST(round({c} * 100) AS BIGINT)"
    mean2 = "floor((2 * sum(" + h + ") + count(*)) / (2 * count(*))) / 100"
    return {
        "matches_by_vehicle": _over(MATCH_RADIUS_SQL, "SELECT vehicle_type, count(*) AS match_count FROM m GROUP BY 1"),
        "matches_by_zone": _over(MATCH_RADIUS_SQL, "SELECT traffic_zone, count(*) AS match_count FROM m GROUP BY 1"),
        "match_averages": _over(
            MATCH_RADIUS_SQL,
            "SELECT count(*) AS match_count, avg(match_score) AS avg_score, avg(distance_km) AS avg_distance_km FROM m",
        ),
        "match_category_counts": _over(
            MATCH_RADIUS_SQL,
            "SELECT count(DISTINCT coalesce(vehicle_type, '\\u0000null')) AS vehicle_types,"
            " count(DISTINCT coalesce(traffic_zone, '\\u0000null')) AS zones FROM m",
        ),
        "zone_stats": _over(
            MATCH_DASHBOARD_SQL,
            "SELECT coalesce(nullif(traffic_zone, ''), 'Unknown') AS traffic_zone, count(*) AS match_count, "
            + mean2.format(c="match_score") + " AS avg_score, "
            + mean2.format(c="distance_km") + " AS avg_distance_km FROM m GROUP BY 1",
        ),
        "distance_by_vehicle": _over(
            MATCH_DASHBOARD_SQL,
            "SELECT coalesce(nullif(vehicle_type, ''), 'Unknown') AS vehicle_type, count(*) AS match_count, "
            + mean2.format(c="distance_km") + " AS avg_distance_km FROM m GROUP BY 1",
        ),
        "match_efficiency": _over(
            MATCH_DASHBOARD_SQL,
            "SELECT count(*) FILTER (WHERE k >= 1) AS at_least_1, count(*) FILTER (WHERE k >= 2) AS at_least_2,"
            " count(*) FILTER (WHERE k >= 3) AS at_least_3, count(*) FILTER (WHERE k = 0) AS no_match"
            " FROM (SELECT i.rider_id, count(m.rider_id) AS k FROM (SELECT DISTINCT rider_id FROM riders"
            " WHERE rider_id IS NOT NULL) i LEFT JOIN m ON m.rider_id = i.rider_id GROUP BY i.rider_id)",
        ),
    }
