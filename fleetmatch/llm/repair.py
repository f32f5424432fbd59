"""Repairs the structure of conversations: user and assistant in turn, after one system turn at most.

Each turn is a symbol for its role and its fault. A repair keeps, deletes or changes the role of each turn and inserts
empty ones, at the least cost. What a run of turns does to the cost is a small matrix: for each state before it and each
state after it, the cheapest edits. Matrices of neighbouring runs combine, so a run that occurs in many conversations is
worked out once: pairs of symbols that often stand together become rules of a grammar (Re-Pair), each rule has one
matrix, and a conversation is a short product of matrices. A matrix does not hold its edits as texts but says at which
state its two halves meet, from which the edits are read back.

The rules are found over all conversations. How many there are affects the work only, never a repair.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.llm.storage import stored

SPACES = " \t\n\v\f\r"
DELETE, CHANGE, INSERT, LEAVE_TRUNCATED = 3, 2, 2, 1
FAULTS = ("none", "truncated", "blank", "duplicate")
ROLES = "uas"
NO_COST = 1 << 60
RULES_AT_ONCE = 32
MOST_RULES = 512
LEAST_PAIRS = 4
PART_TURNS = 50_000

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the cheapest repair of each conversation.

    turns: columns conv_id (an integer), turn, role and text; others are ignored. A conversation's rows are taken by
    turn, null first, and rows of one turn in an order that depends on their content only.
    A turn's first fault counts: blank (no text but white space), duplicate (role and text stood earlier in the
    conversation), truncated (does not end in . ! or ?). Blank and duplicate turns are deleted.

    Returns two tables. The first has a row per conversation: conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other), cost and audit,
    the edits in order: K keeps a turn, D deletes it, R changes its role, I inserts one. Of equally cheap repairs, the
    one whose audit comes first in the alphabet is chosen.
    The second has the repaired turns: conv_id, place (orders them), turn (null if inserted), role, text and edit.

    Roles count by their first letter: u, a or s; all others, null too, can only be changed or deleted. A null text is
    blank. Rows without conv_id form a conversation. An empty table gives empty results.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = turns.withColumn("content", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    keys = ["conv_id", "turn", "content"]
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    fault = F.when(text == "", 2).when(F.right(text, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    role = F.instr(F.lit(ROLES), F.substring(F.coalesce("role", F.lit("")), 1, 1))
    role = F.when(F.coalesce("role", F.lit("")) == "", 0).otherwise(role)
    # Equal rows are interchangeable, so they are one row with a count from here on.
    short = turns.select(*keys, role.alias("role"), fault.alias("fault")).groupBy(*keys, "role", "fault").agg(F.count("*").alias("copies"))
    short = stored(short, "turn-faults")
    again = short.groupBy("conv_id", "content").agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"), F.count("*").alias("n"))
    again = again.where("n > 1").select(F.col("conv_id").alias("in"), F.col("content").alias("of"), F.col("first.turn").alias("first"))
    short = short.join(again, F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("content") == F.col("of")), "left")
    later = F.col("of").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    short = short.select(*keys, "role", "fault", "copies", later.alias("later"))

    ordered = short.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("task", F.spark_partition_id())
    parts = "conv_id long, part long, symbols string, turns array<long>, contents array<long>"
    parts = stored(ordered.mapInArrow(_parts, parts), "conversation-parts")
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "symbols"))).alias("parts"))
    rules = learn_rules(parts.select("symbols"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    answer = "conv_id long, " + counts.removeprefix("gaps long, ") + ", pieces array<struct<part:long,state:int,audit:string>>"
    solved = stored(whole.mapInArrow(_solve(rules), answer), "repairs")

    numbers = parts.select("conv_id", F.explode("turns").alias("turn")).groupBy("conv_id")
    span = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0).cast("long"))
    gaps = numbers.agg(span.alias("gaps")).withColumnRenamed("conv_id", "in")
    report = solved.join(gaps, F.col("conv_id").eqNullSafe(F.col("in"))).select("conv_id", *[c.split()[0] for c in counts.split(", ")])

    pieces = solved.select(F.col("conv_id").alias("in"), F.inline("pieces")).withColumnRenamed("part", "of")
    plan = parts.join(pieces, F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("part") == F.col("of"))).drop("in", "of")
    plan = plan.mapInArrow(_plan, "conv_id long, part long, step long, turn long, content long, new_role string, edit string")
    texts = turns.groupBy(*keys).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    texts = texts.select(*(F.col(k).alias(f"_{k}") for k in keys), "role", "text")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    # An inserted turn has no content to look up.
    repaired = plan.join(texts, (F.col("edit") != "I") & same[0] & same[1] & same[2], "left")
    role, text = F.coalesce("new_role", "role"), F.coalesce("text", F.lit(""))
    return report, repaired.select("conv_id", F.struct("part", "step").alias("place"), "turn", role.alias("role"), text.alias("text"), "edit")


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as role:text lines: conv_id and repaired_sha256.

    Rows stream through in order, so a conversation of any length takes little memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, now, sha, ids, digests = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]), None, None, [], []
        for batch in batches:
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if sha is None or key != now:
                    if sha is not None:
                        ids.append(now)
                        digests.append(sha.hexdigest())
                    now, sha = key, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            yield pa.record_batch([ids, digests], schema=schema)
            ids, digests = [], []
        if sha is not None:
            yield pa.record_batch([[now], [sha.hexdigest()]], schema=schema)

    lines = repaired.select("conv_id", "place", F.concat_ws(":", F.coalesce("role", F.lit("")), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return lines.mapInArrow(digest, "conv_id long, repaired_sha256 string")


# -- turns as symbols -----------------------------------------------------------------------------------------------


def symbol(role: int, fault: int) -> str:
    """One character for a role (0 for others, else its place in ROLES from 1) and a fault (its place in FAULTS)."""
    return chr(65 + role * len(FAULTS) + fault)


SYMBOLS = [symbol(role, fault) for role in range(len(ROLES) + 1) for fault in range(len(FAULTS))]
INITIALS = {ord(symbol(role, fault)): " uas"[role] for role in range(len(ROLES) + 1) for fault in range(len(FAULTS))}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins sorted turns to strings of symbols, at most PART_TURNS in one."""
    names = ["conv_id", "part", "symbols", "turns", "contents"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    schema, done, now, number = pa.schema(list(zip(names, types, strict=True))), [], None, 0

    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "turn", "content", "role", "fault", "copies", "later", "task")), strict=True):
            conv_id, turn, content, role, fault, copies, later, task = row
            repeat = 2 if fault == 2 else 3
            text = symbol(role, repeat if later else fault) + symbol(role, repeat) * (copies - 1)
            if now is None or now[0] != conv_id or len(now[3]) >= PART_TURNS:
                if now is not None:
                    done.append(now)
                now, number = (conv_id, (task << 32) + number, [], [], []), number + 1
            now[2].append(text)
            now[3].extend([turn] * copies)
            now[4].extend([content] * copies)
        yield _batch(done, schema)
        done = []
    if now is not None:
        yield _batch([now], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    if len(schema) > 2 and schema.names[2] == "symbols":
        columns[2] = ["".join(s) for s in columns[2]]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def learn_rules(sequences: DataFrame) -> list[str]:
    """Pairs of symbols that become one symbol each, most frequent first: rule k makes chr(256 + k).

    Each round counts the pairs in all sequences and adds the most frequent ones.
    """
    distinct = stored(sequences.groupBy("symbols").agg(F.count("*").alias("n")), "symbol-sequences")
    rules: list[str] = []
    while len(rules) < MOST_RULES:

        def count(batches: Iterator[pa.RecordBatch], rules=tuple(rules)) -> Iterator[pa.RecordBatch]:
            pairs = Counter()
            for batch in batches:
                for text, n in zip(batch.column("symbols").to_pylist(), batch.column("n").to_pylist(), strict=True):
                    text = shortened(text, rules)
                    for a, b in zip(text, text[1:]):
                        pairs[a + b] += n
            yield pa.RecordBatch.from_pydict({"pair": pa.array(list(pairs), pa.string()), "n": pa.array(list(pairs.values()), pa.int64())})

        pairs = distinct.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        best = pairs.where(F.col("n") >= LEAST_PAIRS).orderBy(F.desc("n"), "pair").limit(min(RULES_AT_ONCE, MOST_RULES - len(rules)))
        new = [r["pair"] for r in best.collect()]
        if not new:
            break
        rules += new
    return rules


def shortened(text: str, rules) -> str:
    for k, pair in enumerate(rules):
        if len(text) < 2:
            break
        text = text.replace(pair, chr(256 + k))
    return text


# -- cost matrices --------------------------------------------------------------------------------------------------


class Run:
    """What a run of turns costs from each state to each state, and where its edits are found.

    order ranks the edits of one row of the matrix by the alphabet. No edits of a row are the beginning of others in it,
    since all settle the same turns and end with one, so the order holds whatever follows.
    """

    def __init__(self, cost, order, via=None, halves=None, edits=None):
        self.cost, self.order, self.via, self.halves, self.edits = cost, order, via, halves, edits

    def audit(self, i: int, j: int) -> str:
        """The edits from state i to state j. The texts of runs with halves are put together once."""
        if self.edits is None:
            self.edits = {}
        if (i, j) not in self.edits:
            left, right = self.halves
            k = self.via[i][j]
            self.edits[i, j] = left.audit(i, k) + right.audit(k, j)
        return self.edits[i, j]


def _after(state: int, role: str) -> int | None:
    """The state after a turn of a role, or None if it may not follow."""
    if role == "s":
        return SYSTEM if state == START else None
    if role == "u":
        return USER if state != USER else None
    return ASSISTANT if role == "a" and state == USER else None


def one_turn(role: int, fault: int) -> Run:
    cost, edits = [[NO_COST] * 4 for _ in range(4)], {}
    for i in range(4):
        state = i
        for inserted in range(3):
            options = [("D", state, DELETE)]
            if fault < 2:
                left = LEAVE_TRUNCATED * fault
                other = _after(state, "u") or _after(state, "a")
                options.append(("R", other, CHANGE + left))
                if role and (kept := _after(state, ROLES[role - 1])) is not None:
                    options.append(("K", kept, left))
            for edit, j, price in options:
                found = price + inserted * INSERT, "I" * inserted + edit
                if found < (cost[i][j], edits.get((i, j), "")) or (i, j) not in edits:
                    cost[i][j], edits[i, j] = found
            state = _after(state, "u") or _after(state, "a")
    order = [_ranks([edits.get((i, j), "~") for j in range(4)]) for i in range(4)]
    return Run(cost, order, edits=edits)


def _ranks(keys: list) -> list[int]:
    places = sorted(range(4), key=keys.__getitem__)
    return [places.index(j) for j in range(4)]


def combined(a: Run, b: Run) -> Run:
    """The run that b makes after a."""
    cost, via, order = [], [], []
    for i in range(4):
        best = [min((a.cost[i][k] + b.cost[k][j], a.order[i][k], k) for k in range(4)) for j in range(4)]
        cost.append([min(c, NO_COST) for c, _, _ in best])
        via.append([k for _, _, k in best])
        order.append(_ranks([(a.order[i][k], b.order[k][j]) for j, (_, _, k) in enumerate(best)]))
    return Run(cost, order, via, (a, b))


def runs_of(rules) -> dict[str, Run]:
    """The matrices of all symbols and rules, each rule from those of its pair."""
    runs = {symbol(role, fault): one_turn(role, fault) for role in range(len(ROLES) + 1) for fault in range(len(FAULTS))}
    for k, (a, b) in enumerate(rules):
        runs[chr(256 + k)] = combined(runs[a], runs[b])
    return runs


# An end after these states needs further turns.
ENDS = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}


def cheapest(text: str, runs: dict[str, Run]) -> tuple[int, str]:
    """Cost and edits of the best repair of a conversation that is given as symbols and rules."""
    cost, order, steps = [0, NO_COST, NO_COST, NO_COST], [0, 1, 2, 3], []
    for name in text:
        run = runs[name]
        best = [min((cost[k] + run.cost[k][j], order[k], k) for k in range(4)) for j in range(4)]
        order = _ranks([(order[k], run.order[k][j]) for j, (_, _, k) in enumerate(best)])
        cost = [min(c, NO_COST) for c, _, _ in best]
        steps.append([k for _, _, k in best])
    total, _, state = min((cost[j] + INSERT * len(end), order[j], j) for j, end in ENDS.items())
    edits = [ENDS[state]]
    for name, via in zip(reversed(text), reversed(steps), strict=True):
        edits.append(runs[name].audit(via[state], state))
        state = via[state]
    return total, "".join(reversed(edits))


def _solve(rules: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, known = runs_of(rules), {}
        for batch in batches:
            rows = []
            for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                text = "".join(p["symbols"] for p in parts)
                if text not in known:
                    if len(known) > 10_000:
                        known.clear()
                    known[text] = cheapest(shortened(text, rules), runs)
                cost, audit = known[text]
                faults = [sum(text.count(symbol(role, fault)) for role in range(len(ROLES) + 1)) for fault in (2, 3, 1)]
                initials = text.translate(INITIALS)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                rows.append((conv_id, *faults, illegal, cost, audit, _pieces(parts, audit)))
            yield _batch(rows, ANSWER)

    return run


PIECE = pa.struct([("part", pa.int64()), ("state", pa.int32()), ("audit", pa.string())])
ANSWER = pa.schema(
    [("conv_id", pa.int64())] + [(k, pa.int64()) for k in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("pieces", pa.list_(PIECE))]
)


def _pieces(parts: list[dict], audit: str) -> list[dict]:
    """The edits of each part, and the state before it. The last part has the turns inserted at the end."""
    pieces, state, steps = [], START, re.finditer("I*[DKR]", audit)
    first = 0
    for k, part in enumerate(parts):
        last = len(audit)
        if k < len(parts) - 1:
            for _ in part["symbols"]:
                last = next(steps).end()
        pieces.append({"part": part["part"], "state": state, "audit": audit[first:last]})
        if k < len(parts) - 1:
            for _, _, state in edited(part["symbols"], state, audit[first:last]):
                pass
        first = last
    return pieces


def edited(symbols: str, state: int, audit: str) -> Iterator[tuple[str, str | None, int]]:
    """Each edit with the role it gives, None for the turn's own, and the state after it."""
    turns = iter(symbols)
    for edit in audit:
        role = None
        if edit != "I":
            own = INITIALS[ord(next(turns))]
        if edit in "IR":
            role = "assistant" if state == USER else "user"
        if edit != "D":
            state = _after(state, role[0] if role else own)
        yield edit, role, state


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each part keeps, changes or inserts, in order."""
    names = ["conv_id", "part", "step", "turn", "content", "new_role", "edit"]
    schema = pa.schema([(k, pa.string() if k in ("new_role", "edit") else pa.int64()) for k in names])
    for batch in batches:
        for row in batch.to_pylist():
            out, place = [], 0
            for step, (edit, role, _) in enumerate(edited(row["symbols"], row["state"], row["audit"])):
                turn, content = (None, None) if edit == "I" else (row["turns"][place], row["contents"][place])
                place += edit != "I"
                if edit != "D":
                    out.append((row["conv_id"], row["part"], step, turn, content, role, edit))
            yield _batch(out, schema)
