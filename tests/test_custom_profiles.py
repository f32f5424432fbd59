"""Scoring profiles with unusual settings, compared with scoring every pair in plain Python."""

import math
import random
from datetime import datetime

import pytest

from fleetmatch.plans.matching import custom_matches
from fleetmatch.sources.tables import DRIVERS, RIDERS, SCORING_PROFILES

TRAFFIC = {"low": 1.0, "medium": 0.9, "high": 0.75}
URGENCY = {"high": 1.3, "medium": 1.0, "low": 0.8}


def distance(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def best(drivers, rider, radius, top_n, bonus):
    reach = 50 if radius is None else radius
    scores = []
    for driver_id, _, point, vehicle, rating, _, zone in drivers:
        d = distance(point, rider[1])
        if radius is None or d <= radius:
            near = 1 - min(d, reach) / reach if reach else 1
            points = 50 * near + (bonus if vehicle == rider[2] else 0) + rating / 5 * 20
            scores.append((-points * TRAFFIC[zone] * URGENCY[rider[3]], driver_id))
    return [(rider[0], k + 1, driver_id, pytest.approx(-s)) for k, (s, driver_id) in enumerate(sorted(scores)[:top_n])]


@pytest.mark.parametrize(("radius", "bonus"), [(None, -15.0), (None, 30.0), (0.0, 30.0), (0.0, -15.0), (80.0, -15.0)])
def test_equals_scoring_every_pair(spark, radius, bonus):
    r = random.Random(4)
    place = lambda: [r.choice([10.0, 10.3, 40.0]) + r.choice([0.0, 0.1]), 20.0 + r.choice([0.0, 0.2])]
    # Most of the best-rated drivers have the same vehicle, so a negative bonus passes over all of them.
    drivers = [(k, "n", place(), "SUV", 4.8 + r.randrange(3) / 10, "available", "low") for k in range(1, 13)]
    drivers += [(k, "n", place(), r.choice(["Sedan", "Luxury"]), r.randint(10, 47) / 10, "available", r.choice(list(TRAFFIC))) for k in range(13, 40)]
    riders = [(k, place() if k % 3 else [-30.0, 100.0], v, u) for k, (v, u) in enumerate([(v, u) for v in ("SUV", "Sedan", "Any") for u in URGENCY], 1)]
    profile = [("p", datetime(2026, 1, 1), radius, 3, bonus, 20.0, None, None)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((drivers, DRIVERS), (riders, RIDERS), (profile, SCORING_PROFILES))]
    found = sorted((m.rider_id, m.rank, m.driver_id, m.match_score) for m in custom_matches(*tables).collect())
    assert found == [row for rider in riders for row in best(drivers, rider, radius, 3, bonus)]
