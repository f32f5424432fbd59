"""Conformed views of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmatch.operators import prepare
from fleetmatch.sources.tables import read_drivers, read_riders


def prepare_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drivers row with lat/lon split out, name as driver_name and service defaults."""
    return prepare.prepare_drivers(read_drivers(spark, data_dir))


def prepare_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every riders row with rider_lat/rider_lon split out and service defaults."""
    return prepare.prepare_riders(read_riders(spark, data_dir))
