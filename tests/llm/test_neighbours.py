import numpy as np

from fleetmatch.llm import neighbours


def exact(ids, rows, query, k):
    score = np.sqrt(((rows - rows[query]) ** 2).sum(1))
    order = [j for j in np.lexsort((ids, score)) if ids[j] != ids[query]][:k]
    return [(int(ids[j]), float(score[j])) for j in order]


def search(spark, ids, rows, every, **kw):
    df = spark.createDataFrame([(int(i), r.tolist(), 1.0) for i, r in zip(ids, rows, strict=True)], "vec_id long, embedding array<double>, score double")
    found = {}
    for r in sorted(neighbours.nearest(df, df.where(f"vec_id % {every} = 0"), **kw).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_on_unclustered_vectors(spark):
    random = np.random.default_rng(1)
    rows = random.normal(size=(6000, 48))
    ids = np.arange(6000)
    found = search(spark, ids, rows, 100)
    hits = [len({x for x, _ in found[q]} & {x for x, _ in exact(ids, rows, q, 10)}) / 10 for q in range(0, 6000, 100)]
    assert np.mean(hits) > 0.85
    assert all(len(v) == 10 for v in found.values())


def test_few_and_equal_vectors_are_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    rows = np.array([[1.0, 0.0]] * 30 + [[0.0, 1.0], [3.0, 4.0]])
    ids = np.arange(32)
    found = search(spark, ids, rows, 5, k=10)
    assert found[0] == exact(ids, rows, 0, 10) == [(k, 0.0) for k in range(1, 11)]
    few = search(spark, ids[-3:], rows[-3:], 31)
    assert few[31] == exact(ids[-3:], rows[-3:], 2, 10)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [2.0, 2.0]), (None, [1.0, 1.0]), (6, []), (5, [2.0, 2.0]), (7, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, neighbours.nearest(df, df).collect())) == [(0, 1, 5, 1.0), (5, 1, 0, 1.0)]
    assert neighbours.nearest(df.limit(0), df).collect() == []


def test_repeated_rows_leave_room_for_others(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [1.0, 0.1])] * 5, (2, [1.0, 0.2]), (3, [1.0, 0.3])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 3)]
