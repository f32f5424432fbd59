import hashlib
import itertools
import random
from collections import defaultdict

from fleetmatch.llm import repair

TURNS = "conv_id long, turn long, role string, text string, edit string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        stripped = (text or "").rstrip(" \t\n\v\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def best_repair(turns):
    """Cost, edits and turns of the best of all repairs, found by trying them."""
    faults, best = faults_of(turns), {("", ()): (0, "")}
    for (role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for (last, out), (cost, audit) in best.items():
            for inserted in range(3):
                edits = [("D", 3, last, out)]
                if fault not in ("blank", "duplicate"):
                    more = fault == "truncated"
                    if (role or "")[:1] in list(NEXT[last]):
                        edits.append(("K", more, role[0], (*out, (role, text))))
                    new = "assistant" if last == "u" else "user"
                    edits.append(("R", 2 + more, new[0], (*out, (new, text))))
                for edit, price, state, result in edits:
                    option = cost + price, audit + edit
                    after[state, result] = min(option, after.get((state, result), option))
                new = "assistant" if last == "u" else "user"
                last, out, cost, audit = new[0], (*out, (new, "")), cost + 2, audit + "I"
        best = after
    ends = []
    for (last, out), (cost, audit) in best.items():
        while last in ("s", "u"):
            new = "assistant" if last == "u" else "user"
            last, out, cost, audit = new[0], (*out, (new, "")), cost + 2, audit + "I"
        ends.append((cost, audit, out))
    return min(ends)


def repaired(spark, conversations):
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    report, turns = repair.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3))
    texts = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place)):
        texts[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in repair.text_digests(turns).collect()}
    for c, lines in texts.items():
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return {r.conv_id: r for r in report.collect()}, texts


def test_equals_the_best_of_all_repairs(spark):
    chance = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Made up.", "Made up", " ", None, "Why?\n", "One!", "Two."]
    conversations = {}
    for c in range(150):
        n = chance.randint(1, 5)
        conversations[c] = [(chance.choice(roles[: 2 + c % 4]), f"{k} {t}" if t and t.strip() and chance.random() < 0.8 else t) for k, t in enumerate(chance.choices(texts, k=n))]
    report, turns = repaired(spark, conversations)
    assert len(report) == len(conversations)
    for c, rows in conversations.items():
        cost, audit, out = best_repair(rows)
        assert (report[c].cost, report[c].audit, turns[c]) == (cost, audit, list(out)), rows
        faults = faults_of(rows)
        assert [report[c][k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = itertools.pairwise((role or " ")[0] for role, _ in rows)
        assert report[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairs)


def test_long_conversations_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repair, "PART_TURNS", 7)
    # Made-up turns: a user speaks twice after every tenth answer.
    rows = [("assistant" if k % 10 and k % 2 else "user", f"Turn {k}.") for k in range(1000)]
    report, turns = repaired(spark, {5: rows, 6: rows[:40], 7: rows})
    assert report[5].audit == report[7].audit and report[5].cost == report[7].cost
    assert [r[0][0] for r in turns[5]] == list("ua" * (len(turns[5]) // 2))
    kept = [t for _, t in turns[5] if t]
    assert kept == [t for k, (_, t) in enumerate(rows) if report[5].audit.replace("I", "")[k] != "D"]


def test_rules_change_no_result():
    chance = random.Random(1)
    plain = repair.runs_of([])
    for _ in range(300):
        text = "".join(chance.choices(repair.SYMBOLS, k=chance.randint(0, 12)))
        rules = []
        for _ in range(4):
            pairs = [a + b for a, b in itertools.pairwise(repair.shortened(text, rules))]
            rules += [chance.choice(pairs)] if pairs else []
        assert repair.cheapest(repair.shortened(text, rules), repair.runs_of(rules)) == repair.cheapest(text, plain)


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi.", ""), (1, 9, "assistant", "Yo.", ""), (1, 5, "user", "Hi.", ""), (1, 5, "user", "Hi.", "")]
    rows += [(None, None, None, None, ""), (2, None, "user", "x" * 3_000_000, "")]
    df = spark.createDataFrame(rows, TURNS)
    report, turns = repair.repair_conversations(df)
    found = {r.conv_id: (r.gaps, r.duplicate, r.blank, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (3, 2, 0, 6, "KDDK"), None: (0, 0, 1, 3, "D"), 2: (0, 0, 0, 3, "D")}
    assert [(r.conv_id, r.turn, r.text) for r in turns.orderBy("place").collect()] == [(1, None, "Hi."), (1, 9, "Yo.")]
    assert [t.collect() for t in repair.repair_conversations(df.limit(0))] == [[], []]
