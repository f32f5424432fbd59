"""Scoring rules of every profile on small rows built here, including dirty values."""

import math

import pytest
from pyspark.sql import functions as F

from fleetmatch import profile as P
from fleetmatch.functions import scoring as S
from fleetmatch.operators import matching as M

DRIVER_SCHEMA = "driver_id bigint, name string, location array<double>, vehicle_type string, rating double, status string, traffic_zone string"
RIDER_SCHEMA = "rider_id bigint, location array<double>, preferred_vehicle string, urgency string"


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "status,expected",
    [("available", (True, True, True)), ("Available", (False, True, True)), (None, (False, True, True)),
     ("", (False, True, False)), ("AVAILABLE ", (False, False, False)), ("busy", (False, False, False))],
)
def test_availability_rules(spark, status, expected):
    got = tuple(
        one(spark, S.is_available(F.col("s"), rule), "s string", (status,))
        for rule in (P.AVAILABLE_EXACT, P.AVAILABLE_RELAXED, P.AVAILABLE_SERVICE)
    )
    assert got == expected


@pytest.mark.parametrize(
    "zone,radius,lenient,dashboard",
    [("Very Low", 0.9, 1.0, 1.0), ("slow", 0.9, 1.0, 1.0), ("medium-high", 0.9, 0.75, 0.9), ("HIGH ", 0.9, 0.75, 0.75),
     ("low", 1.0, 1.0, 1.0), (None, 0.9, 0.9, 0.9), ("", 0.9, 0.9, 0.9)],
)
def test_traffic_weights(spark, zone, radius, lenient, dashboard):
    for prof, want in ((P.RADIUS, radius), (P.LENIENT, lenient), (P.DASHBOARD, dashboard)):
        assert one(spark, S.traffic_weight(F.col("z"), prof), "z string", (zone,)) == want


@pytest.mark.parametrize(
    "urgency,radius,lenient,dashboard",
    [("Very High", 1.0, 1.3, 1.3), ("medium-low", 1.0, 0.8, 1.0), ("urgent", 1.0, 1.0, 1.0), ("LOW", 0.8, 0.8, 0.8)],
)
def test_urgency_weights(spark, urgency, radius, lenient, dashboard):
    for prof, want in ((P.RADIUS, radius), (P.LENIENT, lenient), (P.DASHBOARD, dashboard)):
        assert one(spark, S.urgency_weight(F.col("u"), prof), "u string", (urgency,)) == want


@pytest.mark.parametrize(
    "pref,veh,radius,lenient,dashboard",
    [("suv", "SUV", 30, 30, 30), ("", "", 30, 30, 0), (None, "", 0, 30, 0), (None, "any", 0, 0, 0), ("Sedan", None, 0, 0, 0)],
)
def test_vehicle_points(spark, pref, veh, radius, lenient, dashboard):
    for prof, want in ((P.RADIUS, radius), (P.LENIENT, lenient), (P.DASHBOARD, dashboard)):
        got = one(spark, S.vehicle_points(F.col("p"), F.col("v"), prof), "p string, v string", (pref, veh))
        assert got == want


@pytest.mark.parametrize("rating,radius,lenient,service", [(None, None, 0.0, 10.0), (0.0, 0.0, 0.0, 10.0), (4.0, 16.0, 16.0, 20.0), (float("nan"), None, 0.0, 10.0)])
def test_rating_points(spark, rating, radius, lenient, service):
    for prof, want in ((P.RADIUS, radius), (P.LENIENT, lenient), (P.SERVICE, service)):
        assert one(spark, S.rating_points(F.col("r"), prof), "r double", (rating,)) == want


def test_quantize_is_arithmetic_not_round(spark):
    # 1.005 is stored just below 1.005, so half up on the exact value gives 1.0
    assert one(spark, S.round_half_up2(F.col("x")), "x double", (1.005,)) == 1.0
    assert one(spark, S.truncate2(F.col("x")), "x double", (0.29,)) == 0.28
    assert one(spark, S.truncate2(F.col("x")), "x double", (-1.239,)) == -1.23


# The bundled sample of 15 drivers and 8 riders, and its published best three per rider under the radius rules.
SAMPLE_DRIVERS = [
    (1, 12.9716, 77.5946, "Sedan", 4.8, "available", "medium"), (2, 12.975, 77.590, "Hatchback", 4.3, "available", "low"),
    (3, 12.960, 77.610, "SUV", 4.9, "busy", "high"), (4, 12.980, 77.585, "Sedan", 4.6, "available", "low"),
    (5, 12.965, 77.605, "Hatchback", 4.5, "available", "medium"), (6, 12.972, 77.592, "SUV", 4.9, "available", "low"),
    (7, 12.968, 77.608, "Sedan", 4.7, "available", "high"), (8, 12.977, 77.588, "Luxury", 5.0, "available", "medium"),
    (9, 12.962, 77.612, "Hatchback", 4.2, "busy", "high"), (10, 12.979, 77.591, "SUV", 4.8, "available", "low"),
    (11, 12.970, 77.598, "Sedan", 4.4, "available", "medium"), (12, 12.982, 77.582, "Hatchback", 4.1, "available", "low"),
    (13, 12.958, 77.614, "Luxury", 4.95, "available", "high"), (14, 12.974, 77.594, "SUV", 4.7, "available", "medium"),
    (15, 12.981, 77.587, "Sedan", 4.6, "available", "low"),
]
SAMPLE_RIDERS = [
    (101, 12.970, 77.600, "Sedan", "high"), (102, 12.980, 77.590, "SUV", "medium"), (103, 12.965, 77.605, "Hatchback", "low"),
    (104, 12.978, 77.588, "Luxury", "high"), (105, 12.962, 77.610, "Sedan", "medium"), (106, 12.975, 77.592, "SUV", "high"),
    (107, 12.969, 77.602, "Hatchback", "low"), (108, 12.982, 77.585, "Sedan", "medium"),
]
SAMPLE_TOP3 = {
    101: [(15, 125.4948), (4, 125.3599), (1, 115.3484)], 102: [(10, 99.0447), (6, 98.6844), (14, 88.2040)],
    103: [(2, 76.1845), (12, 74.6176), (5, 70.5600)], 104: [(8, 116.8699), (13, 93.8054), (10, 89.5134)],
    105: [(15, 95.1328), (4, 95.0319), (1, 87.4971)], 106: [(6, 129.0463), (10, 128.3649), (14, 115.3110)],
    107: [(2, 76.5908), (12, 75.0360), (5, 70.1633)], 108: [(4, 98.1776), (15, 98.1564), (1, 87.8801)],
}


def sample_tables(spark):
    d = spark.createDataFrame(
        [(i, f"Driver {i}", [la, lo], v, r, s, z) for i, la, lo, v, r, s, z in SAMPLE_DRIVERS], DRIVER_SCHEMA
    )
    r = spark.createDataFrame([(i, [la, lo], p, u) for i, la, lo, p, u in SAMPLE_RIDERS], RIDER_SCHEMA)
    return d, r


@pytest.mark.parametrize("prof", [P.RADIUS, P.LENIENT])
def test_bundled_sample_reproduces_published_matches(spark, prof):
    d, r = sample_tables(spark)
    rows = M.match(d, r, prof).select("rider_id", "rank", "driver_id", "score_out").collect()
    got = {}
    for row in rows:
        got.setdefault(row["rider_id"], []).append((row["rank"], row["driver_id"], row["score_out"]))
    assert len(rows) == 24
    for rider, want in SAMPLE_TOP3.items():
        ranked = sorted(got[rider])
        assert [x[1] for x in ranked] == [w[0] for w in want]
        for (_, _, s), (_, w) in zip(ranked, want):
            assert math.isclose(s, w, abs_tol=1e-4)


def test_dirty_rows_take_no_part_and_repeats_count_once(spark):
    # made-up rows: bad points, NULL ids, an exact repeat, a NULL rating, a far driver
    drivers = spark.createDataFrame(
        [
            (1, "a", [10.0, 10.0], "Sedan", 4.0, "available", "low"),
            (1, "a", [10.0, 10.0], "Sedan", 4.0, "available", "low"),
            (2, "b", [10.01, 10.0], "SUV", None, "available", "high"),
            (3, "c", [999.0, 10.0], "Sedan", 5.0, "available", "low"),
            (None, "d", [10.0, 10.0], "Sedan", 5.0, "available", "low"),
            (4, "e", [10.0, float("nan")], "Sedan", 5.0, "available", "low"),
            (5, "f", [11.0, 10.0], "Sedan", 5.0, "available", "low"),
            (6, "g", [10.0, 10.0, 1.0], "Sedan", 5.0, "available", "low"),
        ],
        DRIVER_SCHEMA,
    )
    riders = spark.createDataFrame([(7, [10.0, 10.0], "sedan", "high"), (8, None, "Sedan", "low")], RIDER_SCHEMA)
    radius = M.match(drivers, riders, P.RADIUS).orderBy("rank").collect()
    assert [(r["rider_id"], r["driver_id"]) for r in radius] == [(7, 1), (7, 2)]
    assert radius[1]["score_out"] is None
    dash = M.match(drivers, riders, P.DASHBOARD).orderBy("rank").collect()
    assert [r["driver_id"] for r in dash] == [1, 5, 2]
    assert dash[1]["distance_out"] == pytest.approx(111.19, abs=0.01)
