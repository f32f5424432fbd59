"""Jobs over uploaded documents: scans, checks, the service upload and export, the current dataset."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmatch import profile as P
from fleetmatch.operators import matching as M
from fleetmatch.operators import reports as R
from fleetmatch.session import checkpoint_root, materialize, scratch_dir, stored
from fleetmatch.sources import documents as D
from fleetmatch.sources.sinks import DatasetStore
from fleetmatch.sources.tables import read_documents

SNAPSHOT_DRIVERS = ["doc_id", "position", "driver_id", "name", "location", "vehicle_type", "rating", "status", "traffic_zone"]
SNAPSHOT_RIDERS = ["doc_id", "position", "rider_id", "location", "preferred_vehicle", "urgency"]


def bundle_entities(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed driver and rider records of every bundle, as uploaded (no defaults).

    Parsing is done once: the typed records are checkpointed before matching reads them repeatedly.
    """
    b = materialize(D.scan_bundles(docs))
    drivers = b.where(F.col("role") == "drivers").select(
        "doc_id", "position", F.col("entity_id").alias("driver_id"), "name", "location", "vehicle_type", "rating",
        "status", "traffic_zone",
    )
    riders = b.where(F.col("role") == "riders").select(
        "doc_id", "position", F.col("entity_id").alias("rider_id"), "location", "preferred_vehicle", "urgency"
    )
    return drivers, riders


def _first_record_failure(docs: DataFrame, role: str, prefix: str, checks) -> DataFrame:
    recs = D.bundle_records(docs, role)
    rec = F.col("rec")
    reason = None
    for label, bad in checks(rec):
        reason = F.when(bad, F.lit(prefix + label)) if reason is None else reason.when(bad, F.lit(prefix + label))
    return (
        recs.select("doc_id", "position", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("doc_id")
        .agg(F.min_by("reason", "position").alias(f"_{role}_reason"))
    )


def _driver_checks(rec):
    loc = D.field(rec, "location")
    return [
        ("missing_id", D.field(rec, "driver_id").isNull()),
        ("bad_location", ~(D.is_array(loc) & F.coalesce(F.size(D.elements(loc)) == 2, F.lit(False)))),
        ("missing_vehicle", D.field(rec, "vehicle_type").isNull()),
    ]


def _rider_checks(rec):
    loc = D.field(rec, "location")
    return [
        ("missing_id", D.field(rec, "rider_id").isNull()),
        ("bad_location", ~(D.is_array(loc) & F.coalesce(F.size(D.elements(loc)) == 2, F.lit(False)))),
    ]


def upload_checks(docs: DataFrame) -> DataFrame:
    """Per bundle document: accepted, and the first failed check as reason."""
    bundles = docs.where(F.col("kind") == "bundle")
    parsed = D.parsed_body(F.col("body"), D.BUNDLE_ARRAYS)["value"]
    bad = lambda records: F.coalesce(F.size(records) < 1, F.lit(True))
    reason = lambda v: (
        F.when(v.isNull(), F.lit("no_json")).when(bad(v["drivers"]), F.lit("bad_drivers")).when(bad(v["riders"]), F.lit("bad_riders"))
    )
    head = bundles.select("doc_id", "uploaded_at", F.get(F.transform(F.array(parsed), reason), F.lit(0)).alias("_doc_reason"))
    drv = _first_record_failure(bundles, "drivers", "driver_", _driver_checks)
    rdr = _first_record_failure(bundles, "riders", "rider_", _rider_checks)
    out = head.join(drv, "doc_id", "left").join(rdr, "doc_id", "left")
    reason = F.coalesce("_doc_reason", "_drivers_reason", "_riders_reason")
    return out.select("doc_id", "uploaded_at", reason.alias("reason"), reason.isNull().alias("accepted"))


def upload_analytics(docs: DataFrame) -> DataFrame:
    """Per bundle: the check verdict and, for accepted bundles, the service analytics."""
    checks = materialize(upload_checks(docs))
    accepted = checks.where("accepted").select("doc_id")
    drivers, riders = bundle_entities(docs.join(accepted, "doc_id", "left_semi"))
    rating0 = F.when(F.col("rating").isNull() | F.isnan("rating"), F.lit(0.0)).otherwise(F.col("rating"))
    dstats = drivers.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("driver_count"),
        (F.floor(F.avg(rating0) * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)).alias("avg_rating"),
    )
    vdist = (
        drivers.where(F.col("vehicle_type").isNotNull())
        .groupBy("doc_id", "vehicle_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("vehicle_type", "n"))).alias("vehicle_distribution"))
    )
    rstats = riders.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rider_count"))
    matches = M.match(drivers, riders, P.SERVICE, group=["doc_id"])
    mstats = matches.groupBy("doc_id").agg(F.count(F.lit(1)).alias("match_count"))
    out = (
        checks.join(dstats, "doc_id", "left")
        .join(rstats, "doc_id", "left")
        .join(mstats, "doc_id", "left")
        .join(vdist, "doc_id", "left")
    )
    acc = F.col("accepted")
    return out.select(
        "doc_id",
        "accepted",
        "reason",
        F.when(acc, F.col("driver_count")).alias("driver_count"),
        F.when(acc, F.col("rider_count")).alias("rider_count"),
        F.when(acc, F.col("avg_rating")).alias("avg_rating"),
        F.when(acc, F.coalesce("match_count", F.lit(0)).cast("long")).alias("match_count"),
        F.when(acc, F.coalesce("vehicle_distribution", F.create_map().cast("map<string,bigint>"))).alias(
            "vehicle_distribution"
        ),
    )


def current_bundle(docs: DataFrame) -> DataFrame:
    """The accepted bundle with the latest upload time, ties to the larger doc_id: at most one row."""
    return (
        upload_checks(docs)
        .where("accepted")
        .orderBy(F.col("uploaded_at").desc(), F.col("doc_id").desc())
        .limit(1)
        .select("doc_id")
    )


def current_dataset(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    cur = F.broadcast(current_bundle(docs))  # one row by construction
    drivers, riders = bundle_entities(docs.join(cur, "doc_id", "left_semi"))
    return drivers, riders


def service_nested(drivers: DataFrame, riders: DataFrame) -> DataFrame:
    svc = M.match(drivers, riders, P.SERVICE, rider_details=True)
    svc = svc.select(
        "rider_id", "rider_location", "preferred_vehicle", "urgency", "driver_id", "vehicle_type", "rating",
        F.col("distance_out").alias("distance_km"), F.col("score_out").alias("match_score"), "traffic_zone",
        F.col("rank").cast("int"),
    )
    return R.matches_by_rider(svc)


def replace_current_dataset(spark: SparkSession, docs: DataFrame, root: str) -> DatasetStore:
    """Writes the current bundle's drivers, riders and service matches over the stored dataset."""
    drivers, riders = current_dataset(docs)
    store = DatasetStore(spark, root)
    matches = M.match(drivers, riders, P.SERVICE, rider_details=True)
    store.replace(drivers.select(*SNAPSHOT_DRIVERS), riders.select(*SNAPSHOT_RIDERS), matches.drop("_rkey", "_dkey"))
    return store


def dataset_folder(spark: SparkSession) -> str:
    """Where the current dataset is kept from one upload to the next."""
    return f"{checkpoint_root(spark)}/current-dataset"


def export_document(spark: SparkSession, docs: DataFrame, path: str, export_date: str) -> DataFrame:
    """Writes the current dataset's matches as one JSON document; fails when no bundle is accepted.

    The document has ``metadata`` (export time, totals, backend) and ``matches``, nested per rider. A dataset comes from
    one upload, so one task can write it; it does so line by line. ``path`` becomes a folder with that one file.
    Returns the matches as read back from it.
    """
    cur = current_bundle(docs)
    if not cur.take(1):
        raise ValueError("no accepted bundle to export")
    drivers, riders = current_dataset(docs)
    nested = stored(service_nested(drivers, riders), "export-matches")
    totals = spark.range(1).select(
        drivers.select(F.count(F.lit(1))).scalar().alias("totalDrivers"),
        riders.select(F.count(F.lit(1))).scalar().alias("totalRiders"),
        nested.select(F.coalesce(F.sum(F.size("top_matches")), F.lit(0))).scalar().alias("totalMatches"),
    ).first()
    meta = {
        "exportDate": export_date,
        "totalDrivers": totals["totalDrivers"],
        "totalRiders": totals["totalRiders"],
        "totalMatches": totals["totalMatches"],
        "backend": "PySpark",
    }
    number = F.row_number().over(Window.orderBy("rider_id", F.to_json("rider_location")))
    lines = nested.select(number.alias("number"), F.to_json(F.struct(*nested.columns)).alias("value"))
    lines = lines.withColumn("value", F.concat(F.when(F.col("number") > 1, ",").otherwise(""), "value"))
    start, end = f'{{"metadata": {json.dumps(meta)}, "matches": [', "]}"
    frame = spark.createDataFrame([(0, start), (2**31 - 1, end)], "number int, value string")
    frame.unionByName(lines).coalesce(1).sortWithinPartitions("number").select("value").write.mode("overwrite").text(path)
    document = T.StructType([T.StructField("matches", T.ArrayType(nested.schema))])
    return spark.read.schema(document).json(path, multiLine=True).select(F.inline("matches"))


# -- jobs over a data folder --------------------------------------------------------------


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver files holding one JSON array, read with a declared schema, one row per element."""
    return D.scan_driver_arrays(read_documents(spark, data_dir))


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider files in JSON Lines layout, keeping unparsable lines as corrupt records."""
    return D.scan_rider_lines(read_documents(spark, data_dir))


def scan_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload bundles split into typed driver and rider records."""
    return D.scan_bundles(read_documents(spark, data_dir))


def validate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded driver record with its first failed strict and presence check."""
    return D.validate_records(read_documents(spark, data_dir), "drivers")


def validate_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded rider record with its first failed strict and presence check."""
    return D.validate_records(read_documents(spark, data_dir), "riders")


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per uploaded document."""
    return D.document_verdicts(read_documents(spark, data_dir))


def service_upload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every bundle, reports service analytics, and stores the latest accepted bundle."""
    docs = read_documents(spark, data_dir)
    if current_bundle(docs).take(1):
        replace_current_dataset(spark, docs, dataset_folder(spark))
    return upload_analytics(docs)


def dataset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the current dataset and lists its drivers back as uploaded."""
    docs = read_documents(spark, data_dir)
    if not current_bundle(docs).take(1):
        return current_dataset(docs)[0].select(*SNAPSHOT_DRIVERS)
    store = replace_current_dataset(spark, docs, dataset_folder(spark))
    return store.table("drivers")


def service_export_run(spark: SparkSession, data_dir: str, export_date: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Exports the current dataset's matches, nested per rider, with metadata."""
    return export_document(spark, read_documents(spark, data_dir), scratch_dir(spark, "export"), export_date)
