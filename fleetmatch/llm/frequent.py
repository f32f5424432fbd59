"""The most frequent keys of a table of counts, as a list of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_BITS = 16


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The limit (at least 1) rows with the largest n, or all rows if there are fewer. Of equal counts, the smaller keys win.

    counts: columns key (long, distinct) and n (long). Only the chosen rows come to the driver, in no certain order.
    """
    rows = counts.select("key", "n")
    if rows.count() <= limit:
        return rows.toArrow()
    least, ahead = _nth_smallest(rows.select((-F.col("n")).alias("value")), limit)
    last, _ = _nth_smallest(rows.where(F.col("n") == -least).select(F.col("key").alias("value")), limit - ahead)
    return rows.where((F.col("n") > -least) | ((F.col("n") == -least) & (F.col("key") <= last))).toArrow()


def _nth_smallest(rows: DataFrame, nth: int) -> tuple[int, int]:
    """The nth smallest of a column of longs named value, and how many rows are smaller.

    Counts rows by the leading bits that tell them apart, at most 2 ** BIN_BITS bins at a time, then looks into one bin.
    """
    low, high = rows.agg(F.min("value"), F.max("value")).first()
    shift, ahead = ((low ^ high) & (2**64 - 1)).bit_length(), 0
    while shift:
        shift = max(0, shift - BIN_BITS)
        leading = F.shiftright("value", shift)
        for found, held in sorted(rows.groupBy(leading).count().collect()):
            if ahead + held >= nth:
                break
            ahead += held
        low, rows = found << shift, rows.where(leading == found)
    return low, ahead
