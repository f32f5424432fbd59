import random

from fleetmatch.llm import frequent


def test_returns_exactly_the_largest(spark, monkeypatch):
    monkeypatch.setattr(frequent, "BIN_BITS", 5)
    r = random.Random(2)
    rows = [(r.randrange(-(2**63), 2**63), r.choice((1, 16, 17, 18, 900, 2**40))) for _ in range(300)]
    rows += [(-(2**63), 17), (2**63 - 1, 17), (0, 17)]
    counts = spark.createDataFrame(rows, "key long, n long").cache()
    best = sorted(rows, key=lambda row: (-row[1], row[0]))
    for limit in (1, 60, 200, 303, 1000):
        found = frequent.most_frequent(counts, limit).to_pylist()
        assert sorted((x["key"], x["n"]) for x in found) == sorted(best[:limit])
    assert frequent.most_frequent(counts.limit(0), 5).num_rows == 0
