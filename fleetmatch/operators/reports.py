"""Reports over the fleet, the riders and the match results.

Every report is one aggregate (partial aggregation before the shuffle), or a
top-k that Spark plans as ``TakeOrderedAndProject``. Fixed-bucket reports
count every bucket in one pass with ``count_if`` and unpivot, so empty buckets
still show as zero. Means of values already rounded to two decimals are exact:
they sum integer hundredths and round half up with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch.functions.geo import is_valid_point, latitude, longitude
from fleetmatch.functions.scoring import missing_rating, round_half_up2, truncate2


def _fill(c: Column, label: str) -> Column:
    """NULL or '' shown as ``label``; other strings exact."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(label))


def _unpivot_counts(df: DataFrame, buckets: list[tuple[str | int, Column]], key: str, value: str) -> DataFrame:
    """One row per bucket, zeros kept: counts every bucket condition in a single aggregate."""
    agg = df.agg(*[F.count_if(cond).alias(f"_b{i}") for i, (_, cond) in enumerate(buckets)])
    rows = [F.struct(F.lit(label).alias(key), F.col(f"_b{i}").alias(value)) for i, (label, _) in enumerate(buckets)]
    return agg.select(F.inline(F.array(*rows)))


def exact_mean2(hundredths_sum: Column, count: Column) -> Column:
    """Mean of values in hundredths, rounded half up to 2 dp: floor((2s + c) / 2c) / 100."""
    return F.floor((F.lit(2) * hundredths_sum + count) / (F.lit(2) * count)) / F.lit(100.0)


def _hundredths(x: Column) -> Column:
    return F.round(x * F.lit(100.0)).cast("long")


# -- inputs -----------------------------------------------------------------------------------


def fleet_by_vehicle(drivers: DataFrame) -> DataFrame:
    return drivers.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("driver_count"))


def rating_by_vehicle(drivers: DataFrame) -> DataFrame:
    r = F.when(~missing_rating(F.col("rating")), F.col("rating"))
    return drivers.groupBy("vehicle_type").agg(F.avg(r).alias("avg_rating"))


def available_by_zone(drivers: DataFrame) -> DataFrame:
    return (
        drivers.where(F.col("status") == F.lit("available"))
        .groupBy("traffic_zone")
        .agg(F.count(F.lit(1)).alias("driver_count"))
    )


def riders_by_urgency(riders: DataFrame) -> DataFrame:
    return riders.groupBy("urgency").agg(F.count(F.lit(1)).alias("rider_count"))


def urgency_level(urgency: Column) -> Column:
    """'high' if it contains high, else 'low' if it contains low, else 'medium'; NULL or '' is medium."""
    low = F.lower(_fill(urgency, "medium"))
    return F.when(low.contains("high"), F.lit("high")).when(low.contains("low"), F.lit("low")).otherwise("medium")


def urgency_levels(riders: DataFrame) -> DataFrame:
    lvl = urgency_level(F.col("urgency"))
    return _unpivot_counts(riders, [(k, lvl == F.lit(k)) for k in ("high", "medium", "low")], "level", "rider_count")


def riders_by_preference(riders: DataFrame) -> DataFrame:
    return riders.groupBy(_fill(F.col("preferred_vehicle"), "Any").alias("preferred_vehicle")).agg(
        F.count(F.lit(1)).alias("rider_count")
    )


def rating_histogram(drivers: DataFrame) -> DataFrame:
    r = F.col("rating")
    ok = ~missing_rating(r) & (r >= F.lit(1.0)) & (r < F.lit(6.0))
    stars = F.when(ok, F.floor(r))
    out = _unpivot_counts(drivers, [(k, stars == F.lit(k)) for k in range(1, 6)], "stars", "driver_count")
    return out.select(F.col("stars").cast("int"), "driver_count")


def supply_demand_by_vehicle(drivers: DataFrame, riders: DataFrame) -> DataFrame:
    def counts(df: DataFrame, col: str, name: str) -> DataFrame:
        label = F.lower(F.col(col))
        return df.where(label.isNotNull() & (label != F.lit(""))).groupBy(label.alias("label")).agg(
            F.count(F.lit(1)).alias(name)
        )

    supply = counts(drivers.where(F.col("status") == F.lit("available")), "vehicle_type", "available_drivers")
    demand = counts(riders, "preferred_vehicle", "riders")
    return supply.join(demand, "label", "full").select(
        "label",
        F.coalesce("available_drivers", F.lit(0)).alias("available_drivers"),
        F.coalesce("riders", F.lit(0)).alias("riders"),
    )


def preview_drivers(drivers: DataFrame, k: int = 3) -> DataFrame:
    """The k drivers rows with the smallest id (NULL ids out, exact repeats once)."""
    d = drivers.where(F.col("driver_id").isNotNull()).dropDuplicates()
    order = [
        F.col("driver_id").asc(),
        F.col("name").asc_nulls_first(),
        F.col("location").asc_nulls_first(),
        F.col("vehicle_type").asc_nulls_first(),
        F.col("rating").asc_nulls_first(),
        F.col("status").asc_nulls_first(),
        F.col("traffic_zone").asc_nulls_first(),
    ]
    top = d.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "driver_id",
        "name",
        "vehicle_type",
        "rating",
    )


def summary_metrics(drivers: DataFrame, riders: DataFrame, service_matches: DataFrame) -> DataFrame:
    """Counts, mean rating (missing as 0, half up to 1 dp) and drivers per vehicle type, in one row."""
    rating0 = F.when(missing_rating(F.col("rating")), F.lit(0.0)).otherwise(F.col("rating"))
    d = drivers.agg(F.count(F.lit(1)).alias("driver_count"), F.avg(rating0).alias("_avg"))
    vd = (
        drivers.where(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.map_from_entries(F.collect_list(F.struct("vehicle_type", "n"))).alias("vehicle_distribution"))
    )
    spark = drivers.sparkSession
    return spark.range(1).select(
        d.select("driver_count").scalar().alias("driver_count"),
        riders.select(F.count(F.lit(1))).scalar().alias("rider_count"),
        F.coalesce(F.floor(d.select("_avg").scalar() * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0), F.lit(0.0)).alias(
            "avg_rating"
        ),
        service_matches.select(F.count(F.lit(1))).scalar().alias("match_count"),
        vd.select("vehicle_distribution").scalar().alias("vehicle_distribution"),
    )


# -- matches ----------------------------------------------------------------------------------


def match_averages(matches: DataFrame) -> DataFrame:
    return matches.agg(
        F.count(F.lit(1)).alias("match_count"),
        F.avg("match_score").alias("avg_score"),
        F.avg("distance_km").alias("avg_distance_km"),
    )


def count_by(matches: DataFrame, col: str) -> DataFrame:
    return matches.groupBy(col).agg(F.count(F.lit(1)).alias("match_count"))


def match_category_counts(matches: DataFrame) -> DataFrame:
    return matches.agg(
        F.count_distinct(F.struct("vehicle_type")).alias("vehicle_types"),
        F.count_distinct(F.struct("traffic_zone")).alias("zones"),
    )


def distance_by_vehicle(dash: DataFrame) -> DataFrame:
    return dash.groupBy(_fill(F.col("vehicle_type"), "Unknown").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("match_count"),
        exact_mean2(F.sum(_hundredths(F.col("distance_km"))), F.count(F.lit(1))).alias("avg_distance_km"),
    )


def zone_stats(dash: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return (
        dash.groupBy(_fill(F.col("traffic_zone"), "Unknown").alias("traffic_zone"))
        .agg(
            n.alias("match_count"),
            exact_mean2(F.sum(_hundredths(F.col("match_score"))), n).alias("avg_score"),
            exact_mean2(F.sum(_hundredths(F.col("distance_km"))), n).alias("avg_distance_km"),
        )
        .orderBy("traffic_zone")
    )


SCORE_BANDS = ["0-20", "20-40", "40-60", "60-80", "80-100"]


def score_histogram(dash: DataFrame) -> DataFrame:
    s = F.col("match_score")
    band = F.when(s >= F.lit(0.0), F.least(F.floor(s / F.lit(20.0)), F.lit(4)))
    return _unpivot_counts(dash, [(label, band == F.lit(i)) for i, label in enumerate(SCORE_BANDS)], "band", "match_count")


def match_efficiency(riders: DataFrame, dash: DataFrame) -> DataFrame:
    ids = riders.where(F.col("rider_id").isNotNull()).select("rider_id").distinct()
    per = dash.groupBy("rider_id").agg(F.count(F.lit(1)).alias("m"))
    m = F.coalesce(F.col("m"), F.lit(0))
    return ids.join(per, "rider_id", "left").agg(
        F.count_if(m >= 1).alias("at_least_1"),
        F.count_if(m >= 2).alias("at_least_2"),
        F.count_if(m >= 3).alias("at_least_3"),
        F.count_if(m == 0).alias("no_match"),
    )


def _positions(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows in ``order`` with their 1-based position; the sort is a bounded top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_drivers(matches: DataFrame, k: int = 10) -> DataFrame:
    g = matches.groupBy("driver_id", "driver_name", "rating").agg(F.count(F.lit(1)).alias("match_count"))
    order = [
        F.col("match_count").desc(),
        F.col("rating").desc_nulls_last(),
        F.col("driver_id").asc(),
        F.col("driver_name").asc_nulls_first(),
    ]
    return _positions(g, order, k).select("position", "driver_id", "driver_name", "rating", "match_count")


def driver_leaderboard(dash: DataFrame, k: int = 10) -> DataFrame:
    n = F.count(F.lit(1))
    g = dash.groupBy("driver_id", "driver_name", "vehicle_type", "rating").agg(
        n.alias("match_count"), exact_mean2(F.sum(_hundredths(F.col("distance_km"))), n).alias("avg_distance_km")
    )
    rating0 = F.when(missing_rating(F.col("rating")), F.lit(0.0)).otherwise(F.col("rating"))
    order = [
        F.col("match_count").desc(),
        rating0.desc(),
        F.col("avg_distance_km").asc(),
        F.col("driver_id").asc(),
        F.col("driver_name").asc_nulls_first(),
    ]
    return _positions(g, order, k).select(
        "position",
        "driver_id",
        _fill(F.col("driver_name"), "N/A").alias("driver_name"),
        "rating",
        "match_count",
        "avg_distance_km",
        "vehicle_type",
    )


MATCH_STRUCT = ["driver_id", "vehicle_type", "rating", "distance_km", "match_score", "traffic_zone"]


def nested_matches(service: DataFrame, group: list[str]) -> DataFrame:
    """One row per group with its matches as a rank-ordered array (at most top_n per rider)."""
    entries = F.array_sort(F.collect_list(F.struct("rank", *MATCH_STRUCT)))
    return service.groupBy(*group).agg(
        F.transform(entries, lambda e: F.struct(*[e[c].alias(c) for c in MATCH_STRUCT])).alias("top_matches")
    )


def matches_by_rider(service: DataFrame) -> DataFrame:
    return nested_matches(service, ["rider_id", "rider_location", "preferred_vehicle", "urgency"])


def _four_decimals(x: Column) -> Column:
    """A coordinate with 4 decimals, rounded half up on its exact binary value.

    Two steps of 45 bits turn it into an integer without loss, so the rest is integer arithmetic.
    """
    step, big = float(2**45), lambda c: c.cast("decimal(18,0)")
    high = F.abs(x) * F.lit(step)
    low = (high - F.floor(high)) * F.lit(step)
    units = big(F.floor(high)) * big(F.lit(2**45)) + big(F.floor(low))
    half = big(F.lit(2**45)) * big(F.lit(2**44))
    doubled = big(F.lit(2**45)) * big(F.lit(2**45))
    scaled = F.call_function("div", units * F.lit(10_000) + half, doubled)
    whole, rest = F.call_function("div", scaled, F.lit(10_000)).cast("string"), F.lpad((scaled % F.lit(10_000)).cast("string"), 4, "0")
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), whole, F.lit("."), rest)


def location_text(location: Column) -> Column:
    """'[lat, lon]' with 4 decimals rounded half up on the exact value; NULL for an invalid point."""
    txt = F.concat(F.lit("["), _four_decimals(latitude(location)), F.lit(", "), _four_decimals(longitude(location)), F.lit("]"))
    return F.when(is_valid_point(location), txt)


def rider_match_board(riders: DataFrame, dash: DataFrame) -> DataFrame:
    rows = riders.where(F.col("rider_id").isNotNull()).dropDuplicates()
    per = dash.groupBy("rider_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "driver_id"))), lambda e: e["driver_id"]).alias(
            "driver_ids"
        )
    )
    ids = F.coalesce(F.col("driver_ids"), F.array().cast("array<bigint>"))
    return rows.join(per, "rider_id", "left").select(
        "rider_id",
        location_text(F.col("location")).alias("location_text"),
        _fill(F.col("preferred_vehicle"), "Any").alias("preferred_vehicle"),
        _fill(F.col("urgency"), "Normal").alias("urgency"),
        (F.size(ids) > 0).alias("matched"),
        ids.alias("driver_ids"),
    )


def ordered_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("rider_id").asc(), F.col("rank").asc()]
    out = _positions(matches, order, k)
    return out.select("position", *[c for c in matches.columns])


def unmatched_riders(riders: DataFrame, matches: DataFrame) -> DataFrame:
    rows = riders.where(F.col("rider_id").isNotNull()).dropDuplicates()
    matched = matches.select("rider_id").distinct()
    return rows.join(matched, "rider_id", "left_anti").select(
        "rider_id",
        F.when(is_valid_point("location"), F.lit("none_in_range")).otherwise(F.lit("no_valid_point")).alias("reason"),
    )


def driver_match_load(drivers: DataFrame, matches: DataFrame) -> DataFrame:
    ids = (
        drivers.where(
            F.col("driver_id").isNotNull() & (F.col("status") == F.lit("available")) & is_valid_point("location")
        )
        .select("driver_id")
        .distinct()
    )
    per = matches.groupBy("driver_id").agg(F.count(F.lit(1)).alias("match_count"))
    return ids.join(per, "driver_id", "left").select(
        "driver_id", F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count")
    )


def preset_comparison(radius: DataFrame, dashboard: DataFrame, service: DataFrame) -> DataFrame:
    def first(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("rank") == 1).select("rider_id", F.col("driver_id").alias(name))

    j = first(radius, "radius_top").join(first(dashboard, "dashboard_top"), "rider_id", "full")
    j = j.join(first(service, "service_top"), "rider_id", "full")
    agree = (
        F.col("radius_top").isNotNull()
        & (F.col("radius_top") == F.col("dashboard_top"))
        & (F.col("radius_top") == F.col("service_top"))
    )
    return j.select("rider_id", "radius_top", "dashboard_top", "service_top", F.coalesce(agree, F.lit(False)).alias("all_agree"))


def quantize_columns(pairs: DataFrame) -> DataFrame:
    """Distance and score of each pair rounded half up and truncated to 2 dp."""
    return pairs.select(
        "rider_id",
        "driver_id",
        "distance_km",
        round_half_up2(F.col("distance_km")).alias("distance_rounded"),
        truncate2(F.col("distance_km")).alias("distance_truncated"),
        "match_score",
        round_half_up2(F.col("match_score")).alias("score_rounded"),
        truncate2(F.col("match_score")).alias("score_truncated"),
    )
