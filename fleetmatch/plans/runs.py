"""End-to-end batch jobs: match, report, write the matches, and return them.

Each run writes into a new folder under the session's checkpoint folder (or
the folder given), replacing any earlier output there, and returns the
matches read back from what it wrote, so the result proves the round trip.
The matches are under ``matches``, each side report as JSON Lines under
``reports/<name>``; ``RunResult.reports`` holds them as read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmatch import profile as P
from fleetmatch.operators import matching as M
from fleetmatch.operators import reports as R
from fleetmatch.plans.candidates import sample_pairs_of
from fleetmatch.plans.matching import batch_matches
from fleetmatch.plans.reports import candidate_avg_of, candidate_totals, funnel_of
from fleetmatch.session import materialize, scratch_dir
from fleetmatch.sources import sinks
from fleetmatch.sources.tables import read_drivers, read_riders

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("rider_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("driver_name", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("match_score", T.DoubleType()),
        T.StructField("traffic_zone", T.StringType()),
    ]
)
CLASSIC_COLUMNS = ["rider_id", "driver_id", "driver_name", "vehicle_type", "rating", "distance", "match_score", "traffic_zone", "rank"]
_BY_NAME = {f.name: f for f in BATCH_SCHEMA.fields}
CLASSIC_SCHEMA = T.StructType(
    [T.StructField("distance", T.DoubleType()) if c == "distance" else _BY_NAME[c] for c in CLASSIC_COLUMNS]
)


@dataclass
class RunResult:
    matches: DataFrame
    output: str
    reports: dict[str, DataFrame] = field(default_factory=dict)


def written(matches: DataFrame, output: str, reports: dict[str, DataFrame]) -> RunResult:
    """Writes the reports of a run beside its matches."""
    back = {}
    for name, report in reports.items():
        sinks.write_json_lines(report, f"{output}/reports/{name}")
        back[name] = sinks.read_json_lines(report.sparkSession, f"{output}/reports/{name}", report.schema)
    return RunResult(matches, output, back)


def _out(spark: SparkSession, name: str, output: str | None) -> str:
    return output or scratch_dir(spark, name)


def radius_job(spark: SparkSession, drivers: DataFrame, riders: DataFrame, output: str | None = None) -> RunResult:
    """Radius matching with the funnel, mean candidate score, per-vehicle and per-zone reports; CSV out."""
    path = _out(spark, "radius-run", output)
    m = batch_matches(drivers, riders, P.RADIUS)
    sinks.write_csv(m, f"{path}/matches")
    back = sinks.read_csv(spark, f"{path}/matches", BATCH_SCHEMA)
    # Two reports need all candidate pairs, which are by far the largest step: they are listed once for both.
    totals = materialize(candidate_totals(M.candidates(drivers, riders, P.RADIUS)))
    return written(
        back,
        path,
        {
            "match_funnel": funnel_of(drivers, riders, totals=totals, matches=back),
            "candidate_avg_score": candidate_avg_of(drivers, riders, totals=totals),
            "matches_by_vehicle": R.count_by(back, "vehicle_type"),
            "matches_by_zone": R.count_by(back, "traffic_zone"),
        },
    )


def _cutoff_job(spark, drivers, riders, prof, name, output) -> RunResult:
    path = _out(spark, name, output)
    m = batch_matches(drivers, riders, prof)
    sinks.write_csv(m, f"{path}/matches")
    back = sinks.read_csv(spark, f"{path}/matches", BATCH_SCHEMA)
    return written(
        back,
        path,
        {
            "match_averages": R.match_averages(back),
            "matches_by_vehicle": R.count_by(back, "vehicle_type"),
            "matches_by_zone": R.count_by(back, "traffic_zone"),
            "top_drivers": R.top_drivers(back),
        },
    )


def lenient_job(spark, drivers, riders, output=None) -> RunResult:
    """Lenient matching written as CSV, with averages, per-vehicle/zone and busiest drivers."""
    return _cutoff_job(spark, drivers, riders, P.LENIENT, "lenient-run", output)


def substring_job(spark, drivers, riders, output=None) -> RunResult:
    """Radius matching with substring traffic and urgency labels, written as CSV."""
    return _cutoff_job(spark, drivers, riders, P.SUBSTRING, "substring-run", output)


def classic_job(spark, drivers, riders, output=None) -> RunResult:
    """50 km matching with first-hit labels and non-empty vehicle rule, written as JSON Lines and CSV."""
    path = _out(spark, "classic-run", output)
    m = batch_matches(drivers, riders, P.CLASSIC).withColumnRenamed("distance_km", "distance").select(*CLASSIC_COLUMNS)
    sinks.write_json_lines(m, f"{path}/matches")
    back = sinks.read_json_lines(spark, f"{path}/matches", CLASSIC_SCHEMA)
    sinks.write_csv(back, f"{path}/csv")
    cands = M.candidates(drivers, riders, P.CLASSIC, best=10).select(
        "rider_id", "driver_id", "distance_km", F.col("raw_score").alias("match_score")
    )
    order = [F.col("match_score").desc_nulls_last(), F.col("rider_id").asc(), F.col("driver_id").asc()]
    as_batch = back.withColumnRenamed("distance", "distance_km")
    return written(
        back,
        path,
        {
            "top_pairs": R._positions(cands, order, 10),
            "match_averages": R.match_averages(as_batch),
            "matches_by_vehicle": R.count_by(back, "vehicle_type"),
            "matches_by_zone": R.count_by(back, "traffic_zone"),
            "top_drivers": R.top_drivers(back),
        },
    )


def input_profile(drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Four input reports stacked as (report, label, value)."""
    def tag(df: DataFrame, report: str, label: str, value: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), F.col(label).alias("label"), F.col(value).cast("double").alias("value"))

    return (
        tag(R.fleet_by_vehicle(drivers), "fleet_by_vehicle", "vehicle_type", "driver_count")
        .unionByName(tag(R.rating_by_vehicle(drivers), "rating_by_vehicle", "vehicle_type", "avg_rating"))
        .unionByName(tag(R.available_by_zone(drivers), "available_by_zone", "traffic_zone", "driver_count"))
        .unionByName(tag(R.riders_by_urgency(riders), "riders_by_urgency", "urgency", "rider_count"))
    )


def input_profile_job(spark: SparkSession, drivers: DataFrame, riders: DataFrame) -> RunResult:
    """The input profile plus a first look at chosen columns and the five-driver sample pairing."""
    return written(
        input_profile(drivers, riders),
        scratch_dir(spark, "input-profile"),
        {"preview": R.preview_drivers(drivers), "sample_pairs": sample_pairs_of(drivers, riders)},
    )


# -- jobs over a data folder --------------------------------------------------------------


def radius_match_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: radius matching end to end, reports, matches written as headed CSV."""
    return radius_job(spark, read_drivers(spark, data_dir), read_riders(spark, data_dir)).matches


def lenient_match_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job with the lenient rules, written as CSV."""
    return lenient_job(spark, read_drivers(spark, data_dir), read_riders(spark, data_dir)).matches


def udf_match_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: 50 km matching with first-hit labels, written as JSON Lines and CSV."""
    return classic_job(spark, read_drivers(spark, data_dir), read_riders(spark, data_dir)).matches


def substring_match_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: 50 km matching with substring traffic and urgency labels, written as CSV."""
    return substring_job(spark, read_drivers(spark, data_dir), read_riders(spark, data_dir)).matches


def input_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles the inputs: fleet and mean rating per vehicle, available per zone, riders per urgency."""
    return input_profile_job(spark, read_drivers(spark, data_dir), read_riders(spark, data_dir)).matches


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard export: every dashboard match in the twelve-column report layout, written as headed CSV."""
    m = M.match(read_drivers(spark, data_dir), read_riders(spark, data_dir), P.DASHBOARD, rider_details=True)
    m = m.select(
        "rider_id", "rider_location", "preferred_vehicle", "urgency", F.col("rank").cast("int"), "driver_id",
        F.col("name").alias("driver_name"), "vehicle_type", "rating", F.col("distance_out").alias("distance_km"),
        F.col("score_out").alias("match_score"), "traffic_zone",
    )
    report = sinks.report_csv(m)
    path = scratch_dir(spark, "report-csv")
    sinks.write_csv(report, path)
    return sinks.read_csv(spark, path, report.schema)
