"""Values that are easily lost or mixed up: texts in CSV, rounded coordinates, and rows that defaults make equal."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fleetmatch.operators.reports import location_text
from fleetmatch.plans.matching import service_matches
from fleetmatch.sources.tables import DRIVERS, RIDERS


def test_coordinates_round_on_their_exact_value(spark):
    r = random.Random(1)
    points = [[-28.74625, 0.00005], [90.0, -180.0], [-0.00001, 1e-12], [12.34565, 179.99995]]
    points += [[round(r.uniform(-89, 89), 5), round(r.uniform(-179, 179), 5)] for _ in range(3000)]
    text = lambda x: f"{'-' if x < 0 else ''}{abs(Decimal(x)).quantize(Decimal('0.0001'), ROUND_HALF_UP)}"
    df = spark.createDataFrame([(p,) for p in points], "p array<double>").select("p", location_text(F.col("p")).alias("t"))
    assert all(x.t == f"[{text(x.p[0])}, {text(x.p[1])}]" for x in df.collect())


def test_rows_that_defaults_make_equal_stay_apart(spark):
    drivers = [(1, "n", [10.0, 10.0], "Sedan", 4.0, s, "low") for s in (None, "available")]
    riders = [(7, [10.0, 10.0], "Sedan", "medium")]
    found = service_matches(spark.createDataFrame(drivers, DRIVERS), spark.createDataFrame(riders, RIDERS))
    assert sorted((x.rider_id, x.rank, x.driver_id) for x in found.collect()) == [(7, 1, 1), (7, 2, 1)]
