"""Intermediate results kept as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a result under a new folder of the checkpoint root and reads it back.

    Later steps then read a columnar copy that all executors share, so neither a lost executor nor a second use
    repeats the work behind it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """Marks a stored table of a few numeric columns for broadcast if its row count allows, else leaves it as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
