import random

import numpy as np
import pyarrow as pa

from fleetmatch.llm import toxicity


def test_pairs_tell_more_than_terms():
    # Two terms that are harmless alone and toxic together.
    texts = [np.array(t) for t in ([0], [1], [0, 1], []) for _ in range(300)]
    toxic = np.array([len(t) == 2 for t in texts], np.int64)
    terms = np.sort(np.concatenate([*toxicity.term_sets(pa.array(["apple pear"]))]))[:2]
    machine = toxicity.fit_machine(terms, texts, toxic)
    pair = machine.factors[0] @ machine.factors[1]
    assert machine.base + machine.weights.sum() + pair > 1 > -1 > machine.base + machine.weights.max()


def test_pairs_of_common_terms():
    # Two terms in 20 % of the clean texts each, never together, and in 45 % of the toxic ones.
    r = np.random.default_rng(1)
    toxic = (np.arange(4000) % 5 == 0).astype(np.int64)
    texts = []
    for mark in toxic:
        held = r.random(6) < 0.2
        held[:2] = r.random() < 0.45 if mark else r.permutation([r.random() < 0.4, False])
        texts.append(np.flatnonzero(held))
    machine = toxicity.fit_machine(np.arange(6, dtype=np.uint64), texts, toxic)
    assert machine.terms.tolist() == [0, 1]
    assert machine.base + machine.weights.sum() + machine.factors[0] @ machine.factors[1] > 1 > -1 > machine.base + machine.weights.max()


def test_rare_toxic_texts(spark):
    # Made-up insults among made-up words.
    r = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ala", "oro", "emi", "unta")]
    rows = [(k, " ".join([*r.choices(words, k=20), *["zogbrain"] * (k % 250 == 0)])) for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 250 == 0)) for k in range(2500)], "doc_id long, toxic int")
    for fit_rows in (20_000, 500):
        found = toxicity.score_toxicity(df, toxicity.learn_toxicity(df, labels, fit_rows)).where(f"toxicity >= {toxicity.THRESHOLD}")
        assert {x.doc_id for x in found.collect()} == set(range(0, 3000, 250))


def test_held_out_texts(spark):
    # Made-up insults among made-up words.
    r = random.Random(4)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ala", "oro", "emi", "unta")]
    rows = []
    for k in range(600):
        text = r.choices(words, k=r.choice((5, 40, 2000 if k % 50 == 0 else 60)))
        if k % 5 == 0:
            text[r.randrange(len(text))] = r.choice(("Zogbrain!", "zogbrains", "blerghead,"))
        rows.append((k, " ".join(text), 0.5))
    df = spark.createDataFrame([*rows, (900, None, 0.5), (900, "", 0.5)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(df, toxicity.learn_toxicity(df, labels)).collect()
    assert {x.doc_id for x in found if x.toxicity >= toxicity.THRESHOLD} == set(range(0, 600, 5))
    assert len(found) == 602 and all(0 <= x.toxicity <= 1 for x in found)
    nothing = toxicity.score_toxicity(df.limit(5), toxicity.learn_toxicity(df, labels.limit(0))).collect()
    assert [x.toxicity for x in nothing] == [0.5] * 5
