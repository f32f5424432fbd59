"""Repeated ids: which rows of a table contradict each other, and which can be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_versions(rows: DataFrame, key: str) -> DataFrame:
    """Different rows, each once and as it came: row, id, row_count and version_count of its id.

    Rows are equal if all their columns are; NaN equals NaN, -0.0 equals 0.0 and null equals null. Rows without an id
    have null counts.
    """
    same = [F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(rows.columns)]
    versions = rows.groupBy(*same).agg(F.first(F.struct(*(f"`{c}`" for c in rows.columns))).alias("row"), F.count("*").alias("copies"))
    versions = versions.select("row", F.col("row")[key].alias("id"), "copies")
    ids = versions.where("id IS NOT NULL").groupBy("id").agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
    return versions.drop("copies").join(ids, "id", "left")


def repeated_ids(versions: DataFrame) -> DataFrame:
    """Ids that more than one row has: id, row_count and version_count."""
    return versions.where("row_count > 1").select("id", "row_count", "version_count").distinct()


def clean_rows(versions: DataFrame) -> DataFrame:
    """Rows with an id that no different row shares."""
    return versions.where("version_count = 1").select("row.*")


def set_aside(versions: DataFrame) -> DataFrame:
    """Rows without an id, and rows whose id belongs to different rows."""
    return versions.where("version_count IS NULL OR version_count > 1").select("row.*")
