from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetmatch.llm import mixing

DOCS = "doc_id long, source string, text string, size string"


def mix(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame(weights, "source string, weight double")
    return mixing.mix_sources(docs, weights, **options).collect()


def by_source(rows):
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
    return taken


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 7)
    rows = [(k, "abc"[k % 3] if k % 5 else None, "w " * (1 + k * 37 % 60), "x") for k in range(600)]
    found = mix(spark, rows, [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 2.0)])
    assert sorted(r.doc_id for r in found) == list(range(600))
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(len(t.split()) for _, _, t, _ in rows))
    targets = {r.source: r.target for r in found}
    for source, taken in by_source(found).items():
        assert abs(taken - targets[source]) <= 30
    for r in found:
        share = r.target / r.source_size
        assert r.copies in (int(share), int(share) + 1) and r.taken == r.copies * r.size


def test_shares_above_the_limit_go_to_the_others(spark):
    rows = [(1, "tiny", "a b", None)] + [(k, "big", "a b c d e", None) for k in range(2, 22)] + [(99, "mid", "w " * 10, None)]
    found = {r.source: r for r in mix(spark, rows, [("tiny", 100.0), ("mid", 10.0), ("big", 1.0)])}
    assert (found["tiny"].target, found["tiny"].taken) == (6.0, 6)
    assert (found["mid"].target, found["mid"].taken) == (30.0, 30)
    assert found["big"].target == pytest.approx(112 - 36)


def test_each_document_keeps_its_expected_copies(spark):
    rows = [(100 * j + k, f"s{j}" if k < 8 else "rest", "w " * (k % 8 + 1), None) for j in range(60) for k in range(16)]
    total = defaultdict(int)
    for r in mix(spark, rows, [("rest", 60.0)] + [(f"s{j}", 3.0) for j in range(60)]):
        if r.source != "rest":
            assert r.target == pytest.approx(54)
            total[r.size] += r.copies
    # Each length stands in 60 sources, with 1.5 copies expected.
    assert set(total) == set(range(1, 9)) and all(70 <= n <= 110 for n in total.values())


def test_odd_rows_and_reruns(spark):
    rows = [(1, "a", None, None), (2, "a", " \t\n", None), (3, "a", "one word", None), (None, "a", "x y", None), (4, None, "x", None)]
    rows += [(5, "b", "x y z", None)] * 9 + [(6, "unweighted", "x", None), (7, "b", "long " * 200_000, None)]
    weights = [("a", 1.0), ("b", 1.0), (None, 1.0), ("absent", 9.0)]
    found = mix(spark, rows, weights)
    assert len(found) == len(rows)
    assert {r.doc_id: r.size for r in found} == {1: 0, 2: 0, 3: 1, None: 2, 4: 1, 5: 3, 6: 1, 7: 200_000}
    assert all(r.taken == 0 for r in found if r.doc_id in (1, 2, 6))
    docs = spark.createDataFrame(rows, DOCS).repartition(5, F.rand())
    again = mixing.mix_sources(docs, spark.createDataFrame(weights, "source string, weight double")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix_sources(docs.limit(0), mixing.cyclic_weights(docs, [5.0, 2.0, 1.0])).collect() == []


def test_weights_repeat_in_code_point_order(spark):
    docs = spark.createDataFrame([("b",), (None,), ("B",), ("é",), ("b",)], "source string")
    assert {r.source: r.weight for r in mixing.cyclic_weights(docs, [5.0, 2.0, 1.0]).collect()} == {"B": 5.0, "b": 2.0, "é": 1.0, None: 5.0}
