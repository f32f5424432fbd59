"""The grid range join equals a brute-force distance test, at the poles, across the antimeridian and with hot cells split."""

import math
import random
import re

import pytest

from fleetmatch.functions.geo import EARTH_RADIUS_KM
from fleetmatch.operators.spatial import SpatialJoin, within_distance


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def points(rng, n, centres, spread):
    out = []
    for _ in range(n):
        la, lo = rng.choice(centres)
        lat = max(-90.0, min(90.0, la + rng.uniform(-spread, spread)))
        lon = lo + rng.uniform(-spread * 3, spread * 3)
        lon = ((lon + 180.0) % 360.0) - 180.0
        out.append((lat, lon))
    return out


CENTRES = [(89.9, 0.0), (-89.95, 120.0), (0.0, 179.9), (0.0, -179.95), (78.0, 15.0), (12.97, 77.59), (45.0, -179.99)]


@pytest.mark.parametrize("radius,budget", [(50.0, None), (50.0, 5), (8.0, None), (120.0, 3)])
def test_grid_join_equals_brute_force(spark, radius, budget):
    rng = random.Random(int(radius) + (budget or 0))
    left = points(rng, 150, CENTRES, 0.8)
    right = points(rng, 120, CENTRES, 0.8)
    pl = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(left)], "pid long, plat double, plon double")
    ar = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(right)], "aid long, alat double, alon double")
    got = within_distance(pl, ar, radius, "plat", "plon", "alat", "alon", pairs_per_task=budget).collect()
    got_pairs = sorted((r["pid"], r["aid"]) for r in got)
    assert len(got_pairs) == len(set(got_pairs)), "a pair met in more than one cell"
    want = sorted((i, j) for i, a in enumerate(left) for j, b in enumerate(right) if haversine(a, b) <= radius)
    # Pairs within a hair of the radius may differ by rounding between the two distance codes.
    near_edge = {(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if abs(haversine(a, b) - radius) < 1e-9}
    assert set(got_pairs) ^ set(want) <= near_edge


@pytest.mark.parametrize(("left", "right"), [(20, 4000), (4000, 20), (600, 600)])
def test_a_hot_cell_is_split_on_both_sides(spark, left, right):
    # All rows stand within one cell.
    side = lambda n, k: spark.range(n).selectExpr(f"id AS {k}id", f"10.0 + id / 1e7 AS {k}lat", f"10.0 AS {k}lon")
    join = SpatialJoin(side(left, "p"), side(right, "a"), 50.0, "plat", "plon", "alat", "alon", pairs_per_task=5000)
    assert join.pairs().count() == left * right
    for rows, n in ((join.points, left), (join.areas, right)):
        # Circles also reach cells without any point, where there is nothing to compare.
        rows = rows.join(join.points.select("_cell").distinct(), "_cell", "left_semi")
        buckets = [r["count"] for r in rows.groupBy("_cell", "_salt").count().collect()]
        assert max(buckets) <= max(n / 4, 100)


def test_circles_are_never_broadcast(spark, tmp_path):
    # Spark takes both sides for tiny, since it doesn't count the copies of each circle.
    for k in "pa":
        spark.range(50).selectExpr(f"id AS {k}id", f"id / 10 AS {k}lat", f"10.0 AS {k}lon").write.parquet(f"{tmp_path}/{k}")
    left, right = (spark.read.parquet(f"{tmp_path}/{k}") for k in "pa")
    pairs = within_distance(left, right, 50.0, "plat", "plon", "alat", "alon")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin[^\[]*\[_cell#\w+, _salt", plan)
    assert not re.search(r"BroadcastHashJoin \[_cell#\w+, _salt", plan)


def test_circles_of_different_sizes(spark):
    rng = random.Random(7)
    left, right = points(rng, 150, CENTRES, 0.5), points(rng, 120, CENTRES, 0.5)
    sizes = [rng.choice([0.0, 0.5, 3.0, 3.125, 6.0, 12.5, 20.0, 50.0]) for _ in right]
    pl = spark.createDataFrame([(i, *a) for i, a in enumerate(left)], "pid long, plat double, plon double")
    ar = [(i, *b, r) for i, (b, r) in enumerate(zip(right, sizes, strict=True))]
    ar = spark.createDataFrame(ar, "aid long, alat double, alon double, size double")
    join = SpatialJoin(pl, ar, 50.0, "plat", "plon", "alat", "alon", area_radius="size")
    want = sorted((i, j) for i, a in enumerate(left) for j, b in enumerate(right) if haversine(a, b) <= sizes[j])
    assert sorted((r.pid, r.aid) for r in join.pairs().collect()) == want
    # Away from the poles, each circle is copied to few cells, whatever its size.
    copies = join.areas.where("abs(alat) < 60").groupBy("aid").count().agg({"count": "max"}).first()[0]
    assert copies <= 12
