"""Reports on matches against answers worked out by hand, with ties, missing values and scores on the edge of a band."""

from fleetmatch.operators import reports

SCHEMA = "rider_id long, driver_id long, driver_name string, vehicle_type string, rating double, distance_km double, match_score double"
MATCHES = [
    (1, 1, "Ana", "SUV", 4.5, 1.01, 0.0),
    (2, 1, "Ana", "SUV", 4.5, 2.02, 19.99),
    (1, 2, None, "Sedan", None, 3.0, 20.0),
    (2, 2, None, "Sedan", None, 1.0, 80.0),
    (1, 3, "Cy", "SUV", 4.5, 1.0, 147.5),
    (3, 3, "Cy", "SUV", 4.5, 1.0, -5.0),
    (4, 4, "Di", "SUV", 5.0, 0.5, None),
]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_busiest_drivers(spark):
    matches = spark.createDataFrame(MATCHES, SCHEMA)
    assert rows(reports.top_drivers(matches, 3)) == [(1, 1, "Ana", 4.5, 2), (2, 3, "Cy", 4.5, 2), (3, 2, None, None, 2)]
    assert rows(reports.driver_leaderboard(matches)) == [
        (1, 3, "Cy", 4.5, 2, 1.0, "SUV"),
        (2, 1, "Ana", 4.5, 2, 1.52, "SUV"),
        (3, 2, "N/A", None, 2, 2.0, "Sedan"),
        (4, 4, "Di", 5.0, 1, 0.5, "SUV"),
    ]


def test_score_bands(spark):
    found = reports.score_histogram(spark.createDataFrame(MATCHES, SCHEMA))
    assert {r.band: r.match_count for r in found.collect()} == {"0-20": 2, "20-40": 1, "40-60": 0, "60-80": 0, "80-100": 2}


def test_riders_by_number_of_matches(spark):
    riders = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, 5, None)], "rider_id long")
    assert rows(reports.match_efficiency(riders, spark.createDataFrame(MATCHES, SCHEMA))) == [(4, 2, 1, 1)]
