"""Conforming the fleet and the riders for matching.

``prepare_drivers`` / ``prepare_riders`` split the point into coordinates and
fill the service defaults on every row. ``match_ready_*`` keep only the rows
that can take part in matching (non-NULL id, valid point), once per exact
repeat, with the coordinates split out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.functions.geo import is_valid_point, latitude, longitude
from fleetmatch.functions.scoring import is_available, missing_rating

DRIVER_COLUMNS = ["driver_id", "name", "location", "vehicle_type", "rating", "status", "traffic_zone"]
RIDER_COLUMNS = ["rider_id", "location", "preferred_vehicle", "urgency"]


def driver_defaults(drivers: DataFrame) -> DataFrame:
    """Service defaults: NULL status is 'available', NULL or NaN rating 0.0, NULL zone 'medium'. '' stays."""
    return (
        drivers.withColumn("status", F.coalesce(F.col("status"), F.lit("available")))
        .withColumn("rating", F.when(missing_rating(F.col("rating")), F.lit(0.0)).otherwise(F.col("rating")))
        .withColumn("traffic_zone", F.coalesce(F.col("traffic_zone"), F.lit("medium")))
    )


def rider_defaults(riders: DataFrame) -> DataFrame:
    """Service defaults: NULL preference is 'Any', NULL urgency 'medium'. '' stays."""
    return riders.withColumn("preferred_vehicle", F.coalesce(F.col("preferred_vehicle"), F.lit("Any"))).withColumn(
        "urgency", F.coalesce(F.col("urgency"), F.lit("medium"))
    )


def prepare_drivers(drivers: DataFrame) -> DataFrame:
    """Every drivers row, with lat/lon split out, name as driver_name and service defaults filled."""
    d = driver_defaults(drivers)
    return d.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        latitude("location").alias("lat"),
        longitude("location").alias("lon"),
        "vehicle_type",
        "rating",
        "status",
        "traffic_zone",
    )


def prepare_riders(riders: DataFrame) -> DataFrame:
    """Every riders row, with rider_lat/rider_lon split out and service defaults filled."""
    r = rider_defaults(riders)
    return r.select(
        "rider_id",
        latitude("location").alias("rider_lat"),
        longitude("location").alias("rider_lon"),
        "preferred_vehicle",
        "urgency",
    )


def row_identity(df: DataFrame) -> Column:
    """Hash of a whole row as it came in; a NULL differs from every value and from a NULL elsewhere."""
    return F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))


def match_ready_drivers(
    drivers: DataFrame, availability: str | None = None, defaults: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Drivers that can be matched: non-NULL id, valid point, exact repeats once, optionally available only.

    Output columns: the input columns plus ``lat``, ``lon`` and ``row_id``, which tells rows apart even
    where defaults make them equal.
    """
    d = drivers.select(*(keep or []), *DRIVER_COLUMNS).where(F.col("driver_id").isNotNull() & is_valid_point("location"))
    d = d.dropDuplicates()
    d = d.withColumn("row_id", row_identity(d))
    if defaults:
        d = driver_defaults(d)
    if availability is not None:
        d = d.where(is_available(F.col("status"), availability))
    return d.withColumn("lat", latitude("location")).withColumn("lon", longitude("location"))


def match_ready_riders(
    riders: DataFrame, defaults: bool = False, distinct: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Riders that can be matched: non-NULL id, valid point, exact repeats once (unless ``distinct`` is off).

    Output columns: the input columns plus ``rider_lat``, ``rider_lon`` and ``row_id``, as for drivers.
    """
    r = riders.select(*(keep or []), *RIDER_COLUMNS).where(F.col("rider_id").isNotNull() & is_valid_point("location"))
    if distinct:
        r = r.dropDuplicates()
    r = r.withColumn("row_id", row_identity(r))
    if defaults:
        r = rider_defaults(r)
    return r.withColumn("rider_lat", latitude("location")).withColumn("rider_lon", longitude("location"))


def availability_flags(drivers: DataFrame) -> DataFrame:
    """Per drivers row, whether it counts as available under the radius, dashboard and service rules."""
    s = F.col("status")
    return drivers.select(
        "driver_id",
        "status",
        is_available(s, "exact").alias("available_radius"),
        is_available(s, "relaxed").alias("available_dashboard"),
        is_available(s, "service").alias("available_service"),
    )
