"""Where and when rides are asked for: counts per map cell, a forecast by the hour, and a map of demand and supply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmatch.functions.geo import is_valid_point, latitude, longitude
from fleetmatch.operators.prepare import DRIVER_COLUMNS

FORECAST_CELLS_PER_DEG = 2
MAP_CELLS_PER_DEG = 16
HOUR_MICROS = 3_600_000_000
# The usual course of a day counts as much as this many days of a cell's own hour.
COMMON_DAYS = 3


def map_cell(location: Column | str, per_degree: int) -> list[Column]:
    """South-west corner of a point's cell, as cell_lat and cell_lon. Longitude 180 is -180."""
    lon = longitude(location)
    lon = F.when(lon == 180.0, -180.0).otherwise(lon)
    corner = lambda x, name: (F.floor(x * per_degree) / float(per_degree)).alias(name)
    return [corner(latitude(location), "cell_lat"), corner(lon, "cell_lon")]


def located_requests(requests: DataFrame, per_degree: int) -> DataFrame:
    """Distinct requests with a usable location: cell_lat, cell_lon and the UTC hour of arrival since 1970."""
    hour = F.floor(F.unix_micros("received_at") / HOUR_MICROS).alias("hour")
    known = requests.where(is_valid_point("location")).dropDuplicates(["request_id"])
    return known.select(*map_cell("location", per_degree), hour)


def forecast_demand(requests: DataFrame) -> DataFrame:
    """Expected requests per cell and hour of the last day, learned from the days before.

    A cell's forecast for an hour is its mean count in that hour of the earlier days, drawn towards what the cell's daily
    total and the common course of the day suggest. Cells without an earlier request have no forecast.
    """
    cell = ["cell_lat", "cell_lon"]
    counts = located_requests(requests, FORECAST_CELLS_PER_DEG).groupBy(*cell, "hour").agg(F.count("*").alias("n"))
    counts = counts.withColumn("day", F.floor(F.col("hour") / 24)).withColumn("hour", F.col("hour") % 24)
    span = counts.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    counts = counts.join(F.broadcast(span))  # one row
    past = counts.where("day < last_day")

    own = past.groupBy(*cell, "hour").agg(F.sum("n").alias("own"))
    totals = past.groupBy(*cell).agg(F.sum("n").alias("total"), F.first("first_day").alias("first_day"), F.first("last_day").alias("last_day"))
    course = past.groupBy("hour").agg(F.sum("n").alias("in_hour"))
    course = course.select("hour", (F.col("in_hour") / course.agg(F.sum("in_hour")).scalar()).alias("share"))
    today = counts.where("day = last_day").select(*cell, "hour", F.col("n").alias("actual"))

    hours = totals.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
    rows = hours.join(own, [*cell, "hour"], "left").join(F.broadcast(course), "hour", "left").join(today, [*cell, "hour"], "left")
    days = F.col("last_day") - F.col("first_day")
    common = F.col("total") * F.coalesce("share", F.lit(0.0)) / days
    expected = (F.coalesce("own", F.lit(0)) + COMMON_DAYS * common) / (days + COMMON_DAYS)
    start = F.timestamp_seconds((F.col("last_day") * 24 + F.col("hour")) * 3600)
    return rows.select(*cell, start.alias("window_start"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), expected.alias("predicted"))


def supply_demand(requests: DataFrame, drivers: DataFrame) -> DataFrame:
    """Requests, their peak hour of day and available drivers per cell; ties between hours go to the earliest."""
    cell = ["cell_lat", "cell_lon"]
    hourly = located_requests(requests, MAP_CELLS_PER_DEG).groupBy(*cell, (F.col("hour") % 24).cast("int").alias("hour")).count()
    peak = F.max(F.struct("count", (-F.col("hour")).alias("earlier")))
    demand = hourly.groupBy(*cell).agg(F.sum("count").alias("requests"), (-peak["earlier"]).alias("peak_hour"))
    ready = drivers.select(*DRIVER_COLUMNS).where(F.col("driver_id").isNotNull() & (F.col("status") == "available") & is_valid_point("location"))
    supply = ready.dropDuplicates().groupBy(*map_cell("location", MAP_CELLS_PER_DEG)).agg(F.count("*").alias("available_drivers"))
    both = demand.join(supply, cell, "full")
    return both.select(*cell, F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "peak_hour", F.coalesce("available_drivers", F.lit(0)).cast("long").alias("available_drivers"))


def geojson_features(cells: DataFrame, per_degree: int) -> DataFrame:
    """One GeoJSON feature per row, as text: the cell's square with the row's other columns as properties."""
    west, south, side = F.col("cell_lon"), F.col("cell_lat"), 1 / per_degree
    corners = [(west, south), (west + side, south), (west + side, south + side), (west, south + side), (west, south)]
    square = F.struct(F.lit("Polygon").alias("type"), F.array(F.array(*(F.array(x, y) for x, y in corners))).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), square.alias("geometry"), F.struct(*cells.columns).alias("properties"))
    return cells.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))
