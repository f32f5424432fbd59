import random

from fleetmatch.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(counts, times=10):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        out[word] = (n, len(others), form, counts.get(form))
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word] += (root,)
    return out


def found(df):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


def test_equals_comparing_all_pairs(spark, monkeypatch):
    # Small cells, so that words go through many parts of the trees.
    monkeypatch.setattr(spelling, "CELL_WORDS", 30)
    monkeypatch.setattr(spelling, "SAMPLE_LEAF", 5)
    chance = random.Random(5)
    counts = {}
    for _ in range(700):
        word = "".join(chance.choice("abcé") for _ in range(chance.randint(7, 9)))
        counts[word] = chance.choice((2, 3, 20, 21, 400))
    # Words of the same letters cannot be told apart by a tree.
    for _ in range(150):
        counts["".join(chance.sample("xxxyyyzz", 8))] = 2
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    words = spark.createDataFrame(rows, "word string")
    assert found(spelling.spelling_variants(words)) == expected(counts)


def test_chains_end_at_the_most_frequent_word(spark):
    counts = {"seperate": 2, "separate": 30, "separated": 300, "seperates": 2, "definite": 5, "definete": 1}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",), ("no-word",)] * 3, "word string")
    del counts["definete"]
    assert found(spelling.spelling_variants(words)) == expected(counts)
    assert found(spelling.spelling_variants(words))["seperates"][4] == "seperates"
    assert found(spelling.spelling_variants(words))["seperate"][4] == "separated"
    assert spelling.spelling_variants(words.limit(0)).collect() == []


def test_letter_runs(spark):
    texts = ["Abcdefg,abcdef ÀBCDEFÉ×x_longest9longest", None, "", "Q" * 300_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = [(r.doc_id, r.word) for r in spelling.letter_runs(docs).collect()]
    assert sorted(runs) == [(0, "abcdefg"), (0, "longest"), (0, "longest"), (0, "Àbcdef\u00c9\u00d7x"), (3, "q" * 300_000)]
    assert len(spelling.spelling_variants(spelling.letter_runs(docs.union(docs))).collect()) == 4
