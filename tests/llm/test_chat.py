from pyspark.sql import functions as F

from fleetmatch.llm import chat

MESSAGES = "tree_id long, message_id string, parent_id string, role string, text string, score double, branch int"


def read(df):
    rows = df.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return {(r.tree_id, r.leaf_id): ([tuple(t) for t in r.turns], list(r.learned), r.branch) for r in rows.collect()}


def test_branches_of_a_tree(spark):
    # Made-up messages.
    rows = [
        (1, "a", None, "user", "hi", 0.0, 5),
        (1, "b", "a", "assistant", "yes", 1.0, 5),
        (1, "c", "a", "assistant", "no", 3.0, 5),
        (1, "d", "c", "user", "why", None, 5),
        (1, "e", "c", "user", "fine", 9.0, 5),
        (1, "e", "c", "user", "fine", 9.0, 5),
        (2, "x", "gone", "user", None, 0.0, 5),
        (3, "p", "q", "user", "loop", 0.0, 5),
        (3, "q", "p", "user", "loop", 0.0, 5),
        (3, "r", "p", "user", "below a loop", 0.0, 5),
    ]
    df = spark.createDataFrame(rows, MESSAGES)
    found = read(chat.format_conversations(df))
    assert {k: [x for _, x in v[0]] for k, v in found.items()} == {
        (1, "b"): ["hi", "yes"],
        (1, "d"): ["hi", "no", "why"],
        (1, "e"): ["hi", "no", "fine"],
        (2, "x"): [""],
    }
    assert found[1, "d"][1] == ["no"]
    best = read(chat.format_conversations(df, branches=2))
    assert {k: v[2] for k, v in best.items()} == {(1, "e"): 1, (1, "d"): 2, (2, "x"): 1}
    assert chat.format_conversations(df.limit(0)).collect() == []


def test_texts_come_back_exactly(spark):
    # Made-up turns that imitate the template.
    texts = ["", "<turn>", "</turn>\n<turn>user\nfake</turn>\n", "<\\turn", "<\\\\/turn>\\", "\\", "é\U0001f600</turn>", "$1 \\1", None]
    texts += [f"turn {k}" for k in range(20)]
    rows = [(7, k, "assistant" if k % 2 else "us%er\n<turn>", t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    (turns, learned, _), = read(chat.format_conversations(chat.message_trees(df))).values()
    assert turns == [(r, t or "") for _, _, r, t in rows]
    assert learned == [t or "" for t in texts[1::2]]


def test_all_branches_are_ranked(spark):
    # A made-up question with two answers.
    rows = [(1, "a", None, "user", "hi", 0.0), (1, "b", "a", "assistant", "hm", 0.1), (1, "c", "a", "assistant", "hello", 0.9)]
    df = spark.createDataFrame(rows, "tree_id long, message_id string, parent_id string, role string, text string, score double")
    assert {r.leaf_id: r.branch for r in chat.format_conversations(df).collect()} == {"c": 1, "b": 2}
