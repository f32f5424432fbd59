"""Jobs that write: the stored dataset, the export document and run reports, on small built uploads."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from fleetmatch.plans import uploads
from fleetmatch.sources.tables import  UPLOAD_DOCUMENTS


def bundle(key, driver_ids, day=1):
    drivers = [{"driver_id": k, "name": f"D\n{k}", "location": [10.0, 20.0], "vehicle_type": "SUV", "rating": 4.5} for k in driver_ids]
    riders = [{"rider_id": k, "location": [10.0, 20.0 + k / 100], "preferred_vehicle": "SUV"} for k in (1, 2)]
    return (key, datetime(2026, 3, day), "bundle", None, json.dumps({"drivers": drivers, "riders": riders}))


def test_export_is_one_document(spark, tmp_path):
    docs = spark.createDataFrame([bundle(1, [5, 6])], UPLOAD_DOCUMENTS)
    rows = uploads.export_document(spark, docs, f"{tmp_path}/export", "2026-03-09T00:00:00Z").collect()
    (file,) = Path(tmp_path, "export").glob("part-*")
    document = json.loads(file.read_text())
    assert document["metadata"] == {"exportDate": "2026-03-09T00:00:00Z", "totalDrivers": 2, "totalRiders": 2, "totalMatches": 4, "backend": "PySpark"}
    assert [m["rider_id"] for m in document["matches"]] == sorted(r.rider_id for r in rows) == [1, 2]
    assert [[m["driver_id"] for m in r.top_matches] for r in rows] == [[5, 6], [5, 6]]
    with pytest.raises(ValueError, match="no accepted bundle"):
        uploads.export_document(spark, docs.limit(0), f"{tmp_path}/none", "2026-03-09T00:00:00Z")
    assert not Path(tmp_path, "none").exists()
