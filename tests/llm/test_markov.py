import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from fleetmatch.llm import markov


def test_forward_and_counts_equal_sums_over_all_state_paths(monkeypatch):
    monkeypatch.setattr(markov, "STATES", 2)
    r = np.random.default_rng(0)
    model = markov.Model(*(x / x.sum(axis, keepdims=True) for x, axis in ((r.random(2), 0), (r.random((2, 2)), 1), (r.random((3, 2)), 0))))
    texts = [np.array(t, np.uint16) for t in ([0, 1, 2], [2], [1, 1, 0, 2])]
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text, found in zip(texts, markov.log_likelihood(model, texts), strict=True):
        chances = {}
        for path in itertools.product(range(2), repeat=len(text)):
            steps = [model.start[path[0]], *(model.move[a, b] for a, b in itertools.pairwise(path))]
            chances[path] = math.prod(steps) * math.prod(model.emit[x, s] for x, s in zip(text, path, strict=True))
        total = sum(chances.values())
        assert np.isclose(found, math.log(total))
        for path, chance in chances.items():
            start[path[0]] += chance / total
            for a, b in itertools.pairwise(path):
                move[a, b] += chance / total
            for x, s in zip(text, path, strict=True):
                emit[x, s] += chance / total
    for ours, theirs in zip(markov.expected_counts(model, texts), (start, move, emit), strict=True):
        assert np.allclose(ours, theirs)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(markov, "KNOWN", 100)
    r = random.Random(6)
    topics = [[f"{t}{k}" for k in range(30)] for t in "abc"]
    rows = [(k, " ".join(r.choices(topics[k % 3], k=r.choice((3, 30, 900))) + [f"once{k}"]), k % 4 == 0) for k in range(240)]
    rows += [(500, None, True), (501, "", None), (502, "NEVER seen  A1", True), (502, "a1", True)]
    df = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, held_out boolean, score int")
    found = sorted(markov.score_texts(df).collect(), key=lambda x: (x.doc_id, x.n_tokens))
    tokens = [(i, [*re.findall(r"[^ \t-\r]+", (t or "").lower()), "\n"], bool(h)) for i, t, h in rows]
    counts = Counter(w for _, t, h in tokens if not h for w in t)
    total = sum(counts.values())
    for x, (i, t, h) in zip(found, sorted(tokens, key=lambda row: (row[0], len(row[1]))), strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (x.doc_id, x.held_out, x.n_tokens, x.n_known, x.train_tokens) == (i, h, len(t), sum(w in counts for w in t), total)
        assert math.isclose(x.base_score, base, rel_tol=1e-9)
    held = [x for x in found if x.held_out and x.doc_id < 500]
    assert sum(x.score for x in held) > sum(x.base_score for x in held) * 0.9
    assert markov.score_texts(df.limit(0)).collect() == []
