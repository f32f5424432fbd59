"""Jobs around the matcher: clean inputs, a demand forecast and a map of demand and supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmatch.operators import cleansing as C
from fleetmatch.operators import demand as D
from fleetmatch.session import scratch_dir, stored
from fleetmatch.sources.tables import read_drivers, read_requests, read_riders


def cleanse(tables: dict[str, tuple[DataFrame, str]], path: str) -> DataFrame:
    """Splits tables into clean rows and quarantined ones, and reports repeated ids.

    tables: for each role its rows and the name of their id. Writes ``<role>s`` and ``quarantine/<role>s`` under path.
    """
    reports = None
    for role, (rows, key) in tables.items():
        versions = stored(C.row_versions(rows, key), f"{role}-versions")
        C.clean_rows(versions).write.parquet(f"{path}/{role}s")
        C.set_aside(versions).select(F.lit(role).alias("role"), "*").write.parquet(f"{path}/quarantine/{role}s")
        report = C.repeated_ids(versions).select(F.lit(role).alias("role"), "id", "row_count", "version_count")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def input_cleanse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports repeated driver and rider ids and sets conflicting rows aside, so that ids are unique before matching."""
    tables = {"driver": (read_drivers(spark, data_dir), "driver_id"), "rider": (read_riders(spark, data_dir), "rider_id")}
    return cleanse(tables, scratch_dir(spark, "cleansed"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual requests per cell and hour of the last day."""
    return D.forecast_demand(read_requests(spark, data_dir))


def supply_demand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, their peak hour and available drivers per map cell, also written as GeoJSON features, one per line."""
    cells = stored(D.supply_demand(read_requests(spark, data_dir), read_drivers(spark, data_dir)), "map-cells")
    D.geojson_features(cells, D.MAP_CELLS_PER_DEG).write.text(scratch_dir(spark, "map-features"))
    return cells
