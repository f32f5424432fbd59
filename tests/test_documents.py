"""Parsing of uploaded documents on bodies built here (made up for the test, including broken ones)."""

import pytest
from pyspark.sql import functions as F

from fleetmatch.sources import documents as D
from fleetmatch.sources.tables import read_documents

DOC_SCHEMA = "doc_id bigint, uploaded_at timestamp, kind string, file_name string, body string"


def docs(spark, rows):
    return spark.createDataFrame([(i, None, k, f, b) for i, k, f, b in rows], DOC_SCHEMA)


def test_document_verdicts(spark):
    rows = [
        (1, "drivers", "d.json", '[{"driver_id": 1}]'),
        (2, "drivers", "d.json", '[{"driver_id": 1}'),
        (3, "drivers", "d.json", ""),
        (4, "drivers", "d.json", "﻿[1]"),
        (5, "riders", "r.jsonl", '{"rider_id": 1}\n{"rider_id": 2}'),
        (6, "riders", "r.json", "null"),
        (7, "riders", "r.json", "[]"),
        (8, "bundle", None, '{"drivers": [{"driver_id": 1}]}'),
        (9, "bundle", None, '{"drivers": [], "riders": [1]}'),
        (10, "bundle", None, '{"drivers": [1], "riders": {"a": 1}}'),
        (11, "bundle", None, "[1]"),
        (12, "bundle", None, '{"drivers": [1], "riders": [2]}'),
    ]
    got = {r["doc_id"]: r["verdict"] for r in D.document_verdicts(docs(spark, rows)).collect()}
    assert got == {1: "ok", 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "not_array",
                   7: "empty", 8: "not_array", 9: "empty", 10: "not_array", 11: "not_object", 12: "ok"}


def test_typed_fields_reject_wrong_json_types(spark):
    body = ('[{"driver_id": 7, "rating": 4, "name": 5, "location": [1.5, "2"], "status": "available"},'
            ' {"driver_id": "7", "rating": "4.5", "location": "1,2"}, 3, {"driver_id": 1.5, "extra": true}]')
    rows = D.scan_driver_arrays(docs(spark, [(1, "drivers", "fleet.json", body)])).orderBy("position").collect()
    assert [r["position"] for r in rows] == [0, 1, 2, 3]
    assert rows[0]["driver_id"] == 7 and rows[0]["rating"] == 4.0 and rows[0]["name"] is None
    assert rows[0]["location"] == [1.5, None] and rows[0]["status"] == "available"
    assert rows[1]["driver_id"] is None and rows[1]["rating"] is None and rows[1]["location"] is None
    assert all(v is None for v in rows[2][2:])
    assert rows[3]["driver_id"] is None


def test_json_lines_keep_corrupt_records(spark):
    body = '{"rider_id": 1, "location": [1, 2]}\n\n   \n[1, 2]\r\n{"rider_id": 3, "urg'
    rows = D.scan_rider_lines(docs(spark, [(1, "riders", "r.jsonl", body)])).orderBy("position").collect()
    assert [(r["position"], r["rider_id"], r["corrupt_record"]) for r in rows] == [
        (0, 1, None), (1, None, "[1, 2]"), (2, None, '{"rider_id": 3, "urg')
    ]


def test_record_checks(spark):
    body = ('[{"driver_id": 0, "location": [1, 2], "vehicle_type": "SUV"},'
            ' {"driver_id": 5, "location": [1], "vehicle_type": "SUV"},'
            ' {"driver_id": 5, "location": ["1", 2], "vehicle_type": "SUV"},'
            ' {"driver_id": 5, "location": [1, 2], "vehicle_type": ""},'
            ' {"location": [1, 2]}, "x", {"driver_id": 5, "location": [1, 2], "vehicle_type": "SUV"}]')
    got = D.validate_records(docs(spark, [(1, "drivers", "d.json", body)]), "drivers").orderBy("position").collect()
    assert [(r["strict_reason"], r["presence_reason"]) for r in got] == [
        ("missing_id", None), ("bad_location", "bad_location"), ("bad_coordinates", None),
        ("missing_vehicle_type", None), ("missing_id", "missing_id"), ("missing_id", "missing_id"), (None, None),
    ]


def test_repeated_keys_and_early_brackets(spark, tmp_path):
    rows = [
        (1, "drivers", "d.json", '[{"driver_id": 1, "driver_id": 2}, {"driver_id": 3}]'),
        (2, "drivers", "d.json", "[1],0]"),
        (3, "drivers", "d.json", '[1}, {"a": 0]'),
    ]
    docs(spark, rows).write.parquet(f"{tmp_path}/upload_documents.parquet")
    uploads = read_documents(spark, str(tmp_path))
    assert {r.doc_id: r.verdict for r in D.document_verdicts(uploads).collect()} == {1: "ok", 2: "malformed", 3: "malformed"}
    assert sorted((r.doc_id, r.driver_id) for r in D.scan_driver_arrays(uploads).collect()) == [(1, 2), (1, 3)]


def test_single_values_only(spark):
    bodies = ["['a']", "[NaN]", "[1,]", "[1] [2]", '[1],"end":0}', "[1]}", "{", " ", None, " [1]\r\n", '{"drivers": {"a": [1]}}', "null"]
    found = D.document_verdicts(docs(spark, [(k, "drivers", "d.json", b) for k, b in enumerate(bodies)])).collect()
    assert [r.verdict for r in sorted(found)] == ["malformed"] * 9 + ["ok", "not_array", "not_array"]


def test_a_body_beyond_the_largest_variant(spark, tmp_path):
    record = '{"driver_id": 7, "location": [1, 2], "vehicle_type": "SUV", "name": "' + "x" * 1000 + '"},'
    rows = docs(spark, [(1, "drivers", "d.json", record), (2, "bundle", None, record)])
    body = F.concat(F.lit("["), F.repeat("body", F.lit(130_000)), F.lit("3]"))
    bundle = F.concat(F.lit('{"riders": [4], "drivers": '), body, F.lit("}"))
    rows.withColumn("body", F.when(F.col("doc_id") == 1, body).otherwise(bundle)).write.parquet(f"{tmp_path}/long")
    rows = spark.read.parquet(f"{tmp_path}/long")
    assert rows.where(F.octet_length("body") < 130 * 2**20).count() == 0
    assert [r.verdict for r in D.document_verdicts(rows).collect()] == ["ok", "ok"]
    scanned = D.scan_driver_arrays(rows).agg(F.count("*"), F.sum("driver_id"), F.max("position")).first()
    assert tuple(scanned) == (130_001, 910_000, 130_000)
    assert D.scan_bundles(rows).groupBy("role").count().orderBy("role").collect() == [("drivers", 130_001), ("riders", 1)]
    checked = D.validate_records(rows, "drivers").groupBy("doc_id", "strict_reason").count().collect()
    assert {tuple(r) for r in checked} == {(d, None, 130_000) for d in (1, 2)} | {(d, "missing_id", 1) for d in (1, 2)}


def test_a_line_too_long_for_a_record_raises(spark, monkeypatch):
    monkeypatch.setattr(D, "MAX_RECORD_BYTES", 30)
    with pytest.raises(Exception, match="cannot be parsed"):
        D.scan_rider_lines(docs(spark, [(1, "riders", "r.jsonl", "[" + "1," * 20 + "1]")])).collect()
