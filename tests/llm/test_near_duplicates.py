import itertools
import random
import re

import numpy as np
import pytest

from fleetmatch.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, n int, token string"


def brute(rows, words, percent):
    def shingles(text):
        found = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()

    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (i, x), (j, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets)


def made_up_corpus():
    r = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    line = "this notice must stay in every copy of the file".split()
    rows = []
    for _ in range(25):
        base = r.choices(vocabulary, k=r.choice((3, 4, 5, 40, 90, 200)))
        for _ in range(r.choice((1, 1, 2, 6))):
            copy = list(base)
            for _ in range(r.choice((0, 0, 1, 2, 3, 6))):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            rows.append(" ".join(copy + line * r.choice((0, 1))))
    rows += [None, "", " \t\n", "One", "one", "ONE two", "É é", "é É", "x y a b c", "x y a b c"]
    return list(enumerate(rows, 10))


@pytest.mark.parametrize(("words", "percent", "limit"), [(4, 85, 100), (5, 80, 100), (4, 85, 2)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, words, percent, limit):
    monkeypatch.setattr(nd, "PAIR_LIMIT", limit)
    monkeypatch.setattr(nd, "BLOCK_SETS", 3)
    monkeypatch.setattr(nd, "COMMON_LEAST", 4)
    rows = made_up_corpus()
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, nd.near_duplicates(df, words, percent).collect())) == brute(rows, words, percent)


def test_odd_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (3, "q r s t u"), (7, "a b c d e"), (8, None)]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    found = sorted(map(tuple, nd.near_duplicates(df).collect()), key=str)
    assert found == sorted([(None, 2, None), (3, 2, 3), (3, 2, 3), (3, 2, 3), (7, 2, 3), (8, 0, 8)], key=str)
    assert nd.near_duplicates(df.limit(0)).collect() == []


def test_forest_spans_each_group():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 5, 10, 15, 500)]
    a, b = nd.forest(np.arange(10, 15), sets, 85)
    assert list(zip(a, b, strict=True)) == [(11, 10), (12, 10), (13, 10)]
