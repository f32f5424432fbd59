"""Report jobs over a data folder; each takes (spark, data_dir) and returns a DataFrame.

Reports over matches take them from the rule set that feeds them: the batch
reports from the radius rules, the dashboard reports from the dashboard rules
and the service analytics from the service rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmatch import profile as P
from fleetmatch.operators import matching as M
from fleetmatch.operators import reports as R
from fleetmatch.plans.matching import batch_matches, dashboard_matches, service_matches
from fleetmatch.sources.tables import read_drivers, read_riders


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_drivers(spark, data_dir), read_riders(spark, data_dir)


def _radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_matches(*_inputs(spark, data_dir), P.RADIUS)


def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_matches(*_inputs(spark, data_dir))


def _service(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_matches(*_inputs(spark, data_dir))


def candidate_totals(candidates: DataFrame) -> DataFrame:
    """One row: the number of candidate pairs and their mean score."""
    return candidates.agg(F.count(F.lit(1)).alias("in_range"), F.avg("raw_score").alias("avg_score"))


def funnel_of(
    drivers: DataFrame,
    riders: DataFrame,
    prof: P.ScoringProfile = P.RADIUS,
    totals: DataFrame | None = None,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Row counts at each matching stage: drivers, available, riders, all pairs, pairs in range, kept.

    ``totals`` (of ``candidate_totals``) and ``matches`` of the same inputs spare finding the pairs again.
    """
    if totals is None or matches is None:
        m = M.Matcher(drivers, riders, prof)
        totals = candidate_totals(m.candidates()) if totals is None else totals
        matches = m.ranked() if matches is None else matches
    available = drivers.where(F.col("status") == F.lit("available"))
    n_available = available.select(F.count(F.lit(1))).scalar()
    n_riders = riders.select(F.count(F.lit(1))).scalar()
    return drivers.sparkSession.range(1).select(
        drivers.select(F.count(F.lit(1))).scalar().alias("drivers"),
        n_available.alias("available_drivers"),
        n_riders.alias("riders"),
        (n_riders * n_available).alias("pairs"),
        totals.select("in_range").scalar().alias("in_range"),
        matches.select(F.count(F.lit(1))).scalar().alias("kept"),
    )


def candidate_avg_of(
    drivers: DataFrame, riders: DataFrame, prof: P.ScoringProfile = P.RADIUS, totals: DataFrame | None = None
) -> DataFrame:
    """Mean score of all candidates, taken from ``totals`` if they are known."""
    totals = candidate_totals(M.candidates(drivers, riders, prof)) if totals is None else totals
    return totals.select("avg_score")


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service analytics: counts, mean rating with missing as zero, drivers per vehicle type."""
    d, r = _inputs(spark, data_dir)
    return R.summary_metrics(d, r, service_matches(d, r))


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of radius matching."""
    return funnel_of(*_inputs(spark, data_dir))


def match_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean score and mean distance of the kept radius matches."""
    return R.match_averages(_radius(spark, data_dir))


def candidate_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of all in-range radius candidates before ranking."""
    return candidate_avg_of(*_inputs(spark, data_dir))


def fleet_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers per exact vehicle type."""
    return R.fleet_by_vehicle(read_drivers(spark, data_dir))


def rating_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per vehicle type, skipping missing ratings."""
    return R.rating_by_vehicle(read_drivers(spark, data_dir))


def available_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available drivers per traffic zone label."""
    return R.available_by_zone(read_drivers(spark, data_dir))


def riders_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per raw urgency value."""
    return R.riders_by_urgency(read_riders(spark, data_dir))


def urgency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per urgency level by the substring rule; three rows, zeros kept."""
    return R.urgency_levels(read_riders(spark, data_dir))


def riders_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per preferred vehicle, missing shown as Any."""
    return R.riders_by_preference(read_riders(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers per whole-star rating from 1 to 5, zeros kept."""
    return R.rating_histogram(read_drivers(spark, data_dir))


def matches_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept radius matches per vehicle type."""
    return R.count_by(_radius(spark, data_dir), "vehicle_type")


def matches_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept radius matches per traffic zone."""
    return R.count_by(_radius(spark, data_dir), "traffic_zone")


def match_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicle types and zones among kept radius matches."""
    return R.match_category_counts(_radius(spark, data_dir))


def distance_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rounded distance of dashboard matches per vehicle type."""
    return R.distance_by_vehicle(_dashboard(spark, data_dir))


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard matches, mean score and mean distance per traffic zone."""
    return R.zone_stats(_dashboard(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard matches per 20-point score band, the top band open-ended."""
    return R.score_histogram(_dashboard(spark, data_dir))


def match_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders with at least one, two and three dashboard matches, and with none."""
    d, r = _inputs(spark, data_dir)
    return R.match_efficiency(r, dashboard_matches(d, r))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten drivers appearing most often among kept radius matches."""
    return R.top_drivers(_radius(spark, data_dir))


def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard leaderboard of the ten busiest matched drivers."""
    return R.driver_leaderboard(_dashboard(spark, data_dir))


def matches_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service view: one row per matched rider with its rank-ordered matches."""
    return R.matches_by_rider(_service(spark, data_dir))


def rider_match_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rider with its dashboard matches, flagging riders with none."""
    d, r = _inputs(spark, data_dir)
    return R.rider_match_board(r, dashboard_matches(d, r))


def ordered_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten radius matches in rider and rank order."""
    return R.ordered_matches(_radius(spark, data_dir))


def preview_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three drivers by id, for a quick look at the input."""
    return R.preview_drivers(read_drivers(spark, data_dir))


def unmatched_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders without a radius match and why."""
    d, r = _inputs(spark, data_dir)
    return R.unmatched_riders(r, batch_matches(d, r, P.RADIUS))


def driver_match_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every available driver, how many riders list it among their best three."""
    d, r = _inputs(spark, data_dir)
    return R.driver_match_load(d, batch_matches(d, r, P.RADIUS))


def supply_demand_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available drivers against riders wanting each vehicle label."""
    return R.supply_demand_by_vehicle(*_inputs(spark, data_dir))


def preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider, the first-ranked driver under the radius, dashboard and service rules."""
    d, r = _inputs(spark, data_dir)
    return R.preset_comparison(batch_matches(d, r, P.RADIUS), dashboard_matches(d, r), service_matches(d, r))


def approx_in_range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of radius candidate pairs, counted exactly by the range join without listing them."""
    c = M.candidates(*_inputs(spark, data_dir), P.RADIUS)
    return c.agg(F.count(F.lit(1)).cast("double").alias("in_range_estimate"))
