import json
import math
from datetime import datetime, timedelta

from fleetmatch.operators import cleansing, demand
from fleetmatch.plans.operations import cleanse
from fleetmatch.sources.tables import DRIVERS, RIDE_REQUESTS, RIDERS

DAY = datetime(2026, 3, 2)


def request(key, at, place, rider=1):
    return (key, at, None, rider, place, "SUV", "low")


def driver(key, place, status="available", rating=4.0):
    return (key, "A", place, "SUV", rating, status, "low")


def test_forecast_follows_the_daily_cycle(spark):
    rows, actual = [], {}
    for day in range(6):
        for hour in range(24):
            for cell, busy in (((10.2, 20.2), 8), ((10.2, 180.0), 3)):
                n = round(busy * (1 + math.sin(hour / 4)) + (day + hour) % 2)
                rows += [request(len(rows) + k, DAY + timedelta(days=day, hours=hour, minutes=k), list(cell)) for k in range(n)]
                actual[day, hour, cell] = n
    rows += [rows[-1], request(10**9, DAY + timedelta(days=5), [0.0, 0.0]), request(10**9 + 1, DAY, [91.0, 0.0])]
    found = demand.forecast_demand(spark.createDataFrame(rows, RIDE_REQUESTS)).collect()
    assert len(found) == 48 and {(r.cell_lat, r.cell_lon) for r in found} == {(10.0, 20.0), (10.0, -180.0)}
    error = before = 0
    for r in found:
        hour = (r.window_start - DAY).total_seconds() / 3600 - 5 * 24
        cell = (10.2, 20.2) if r.cell_lon == 20 else (10.2, 180.0)
        assert r.actual == actual[5, hour, cell]
        error += abs(r.predicted - r.actual)
        before += abs(actual[4, hour, cell] - r.actual)
    assert error < before
    assert demand.forecast_demand(spark.createDataFrame(rows[:5], RIDE_REQUESTS)).collect() == []


def test_map_of_supply_and_demand(spark):
    at = lambda hour: DAY + timedelta(hours=hour)
    requests = [request(1, at(9), [1.0, -0.01]), request(1, at(9), [1.0, -0.01]), request(2, at(33), [1.01, -0.02]), request(3, at(5), [1.0, -0.03]), request(4, at(29), [1.0, -0.03]), request(5, at(1), None)]
    drivers = [driver(7, [1.0, -0.01]), driver(7, [1.0, -0.01]), driver(8, [5.0, 5.0]), driver(9, [5.0, 5.0], "busy"), driver(None, [5.0, 5.0])]
    cells = demand.supply_demand(spark.createDataFrame(requests, RIDE_REQUESTS), spark.createDataFrame(drivers, DRIVERS))
    assert sorted(map(tuple, cells.collect())) == [(1.0, -0.0625, 4, 5, 1), (5.0, 5.0, 0, None, 1)]
    features = [json.loads(r.value) for r in demand.geojson_features(cells, 16).collect()]
    assert sorted(tuple(f["properties"].values()) for f in features) == sorted(map(tuple, cells.collect()))
    assert {f["geometry"]["type"] for f in features} == {"Polygon"}
    assert all(f["geometry"]["coordinates"][0][0] == [f["properties"]["cell_lon"], f["properties"]["cell_lat"]] for f in features)


def test_conflicting_rows_are_set_aside(spark, tmp_path):
    rows = [driver(1, [0.0, 1.0]), driver(1, [-0.0, 1.0]), driver(2, [1.0, 1.0]), driver(2, [1.0, 2.0]), driver(2, [1.0, 2.0]), driver(None, None), driver(None, None)]
    rows += [driver(0, None, rating=math.nan)] * 2 + [driver(5, None)]
    riders = [(1, None, "SUV", "low"), (3, None, "SUV", None), (3, None, "suv", None)]
    tables = {"driver": (spark.createDataFrame(rows, DRIVERS), "driver_id"), "rider": (spark.createDataFrame(riders, RIDERS), "rider_id")}
    report = cleanse(tables, f"{tmp_path}/first")
    assert sorted(map(tuple, report.collect())) == [("driver", 0, 2, 1), ("driver", 1, 2, 1), ("driver", 2, 3, 2), ("rider", 3, 2, 2)]
    clean = {role: (spark.read.parquet(f"{tmp_path}/first/{role}s"), key) for role, (_, key) in tables.items()}
    assert sorted(r.driver_id for r in clean["driver"][0].collect()) == [0, 1, 5]
    aside = spark.read.parquet(f"{tmp_path}/first/quarantine/drivers").collect()
    assert sorted((r.role, r.driver_id or -1) for r in aside) == [("driver", -1), ("driver", 2), ("driver", 2)]
    assert cleanse(clean, f"{tmp_path}/second").collect() == []
    again = spark.read.parquet(f"{tmp_path}/second/drivers")
    assert again.count() == 3 and cleansing.set_aside(cleansing.row_versions(again, "driver_id")).count() == 0
