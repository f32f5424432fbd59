"""A hidden Markov language model, trained by Baum-Welch counts that Spark adds up over all partitions.

The hidden states emit symbols: the SYMBOLS most frequent words, one symbol for all other words, and the end of the
text. Which of the other words it is does not depend on the state; it has its smoothed share of their counts. The
log-probability of a text is therefore its symbols' forward probability plus a sum over its rarer words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.llm.frequent import most_frequent
from fleetmatch.llm.shingles import GROUP_BYTES, hashed_words, text_bytes
from fleetmatch.llm.storage import stored

STATES = 8
SYMBOLS = 16_384
KNOWN = 262_144
RARE, END = SYMBOLS, SYMBOLS + 1
SEGMENT = 512
SHARES = (8, 8, 4, 2, 1, 1)
COUNT_TOKENS = 4_000_000
TRAIN_TOKENS = 500_000
SCORE_TOKENS = 4_000_000


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row for each symbol

    @staticmethod
    def first(counts: np.ndarray) -> Model:
        """States that differ at random and tend to last."""
        emit = (counts + 1.0)[:, None] * np.random.default_rng(5).gamma(2.0, size=(len(counts), STATES))
        move = np.full((STATES, STATES), 0.02 / (STATES - 1))
        np.fill_diagonal(move, 0.98)
        return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray, share: np.ndarray) -> Model:
        """Smoothed so that nothing is impossible: each state also holds a little of the words' overall shares."""
        emit, move = emit + 50 * share[:, None], move + 0.1
        return Model((start + 0.1) / (start + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _by_length(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts joined together, their starts from the longest on, how many are longer than each length, and the order."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    longer = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
    return np.concatenate(texts), starts, longer, order


def log_likelihood(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each text's exact probability, by the forward recursion with scaling at each step."""
    flat, starts, longer, order = _by_length(texts)
    total = np.zeros(len(texts))
    state = np.tile(model.start, (len(texts), 1))
    for t, n in enumerate(longer.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[flat[starts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected numbers of starts, moves and emissions over the texts."""
    flat, starts, longer, _ = _by_length(texts)
    ahead, scales, emits, state = [], [], [], np.tile(model.start, (len(texts), 1))
    for t, n in enumerate(longer.tolist()):
        emits.append(model.emit[flat[starts[:n] + t]])
        state = (state[:n] @ model.move if t else state[:n]) * emits[t]
        scales.append(state.sum(1, keepdims=True))
        state = state / scales[t]
        ahead.append(state)
    move, share, places = np.zeros_like(model.move), [], []
    back = np.ones((0, STATES))
    for t in range(len(longer) - 1, -1, -1):
        now = np.ones((int(longer[t]), STATES))
        if len(back):
            weighted = emits[t + 1] * back / scales[t + 1]
            move += ahead[t][: len(back)].T @ weighted
            now[: len(back)] = weighted @ model.move.T
        share.append(ahead[t] * now)
        places.append(flat[starts[: longer[t]] + t])
        back = now
    symbols, shares = np.concatenate(places), np.concatenate(share)
    emit = np.stack([np.bincount(symbols, shares[:, k], len(model.emit)) for k in range(STATES)], axis=1)
    return share[-1].sum(0), move * model.move, emit


def _word_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES)) - 1)
        yield hashed_words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts: key (its hash) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(block), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for words, _ in _word_groups(batch.column("text")):
                block.append(words)
                size += len(words)
                if size >= COUNT_TOKENS:
                    yield flush()
                    block, size = [], 0
        if block:
            yield flush()

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Trains on the rows that are not held out and scores all rows.

    docs: doc_id, text and held_out (boolean, null counts as false); other columns are ignored. A null text is empty
    and consists of its end only. Repeated rows are scored, and learnt from, each time.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those seen in training), train_tokens, base_score
    (log10 probability by add-one word frequencies) and score (log10 probability by the model).
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = stored(word_counts(docs.where("NOT held_out")), "word-counts")
    texts = docs.where("NOT held_out").count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, size = words + texts, distinct + (texts > 0)

    known = most_frequent(counts, KNOWN)
    keys, often = np.array(known.column("key"), np.int64).view(np.uint64), np.array(known.column("n"), np.int64)
    best = np.lexsort((keys, -often))[:SYMBOLS]
    symbol = np.full(len(keys), RARE, np.uint16)
    symbol[best] = np.arange(len(best))
    rare_words, rare_kinds = words - int(often[best].sum()), distinct - len(best)
    frequency = np.zeros(SYMBOLS + 2)
    frequency[: len(best)], frequency[RARE], frequency[END] = often[best], rare_words, texts
    by_key = np.argsort(keys)
    table = spark.sparkContext.broadcast((keys[by_key], often[by_key], symbol[by_key]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, often, symbol = table.value
        for batch in batches:
            row = 0
            for hashes, at in _word_groups(batch.column("text")):
                place = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                logs, kinds = np.zeros(len(hashes)), np.full(len(hashes), RARE, np.uint16)
                logs[hit], kinds[hit] = np.log10(often[place[hit]] + 1.0), symbol[place[hit]]
                sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (hit, logs, logs * (kinds == RARE), kinds == RARE)]
                parts = [x[at[1:]] - x[at[:-1]] for x in sums]
                spans = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
                chain = [np.append(kinds[a:b], np.uint16(END)).tobytes() for a, b in spans]
                other = [hashes[a:b][~hit[a:b]].view(np.int64) for a, b in spans]
                n = len(spans)
                columns = [batch.column("doc_id").slice(row, n), batch.column("held_out").slice(row, n), pa.array(np.diff(at) + 1)]
                columns += [pa.array(x.astype(t)) for x, t in zip(parts, (np.int64, float, float, np.int64), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(chain, pa.binary()), pa.array(other, pa.list_(pa.int64()))], names)
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, hits long, logs double, rare_logs double, n_rare long, chain binary, others array<long>"
    names = [x.split()[0] for x in schema.split(", ")]
    rows = stored(docs.mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()), "symbols")

    found = rows.select("row", F.explode("others").alias("key")).join(counts, "key").groupBy("row")
    found = found.agg(F.count("*").alias("more_hits"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    model = spark.sparkContext.broadcast(train(rows.where("NOT held_out").select("row", "chain"), frequency))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, chains in _chains(batches, SCORE_TOKENS):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(log_likelihood(model.value, chains) / np.log(10))], ["row", "forward"])

    scores = rows.select("row", "chain").mapInArrow(forward, "row long, forward double")
    joined = rows.drop("chain", "others").join(scores, "row").join(found, "row", "left")
    more, logs = F.coalesce("more_hits", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    ends = float(np.log10(texts + 1.0))
    rare = float(np.log10(rare_words + rare_kinds + 1.0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("hits") + more + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + logs + ends - F.col("n_tokens") * float(np.log10(total + size + 1.0))).alias("base_score"),
        (F.col("forward") + F.col("rare_logs") + logs - F.col("n_rare") * rare).alias("score"),
    )


def _chains(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Rows and their symbols, in groups of about so many tokens."""
    keys, chains, size = [], [], 0
    for batch in batches:
        for key, chain in zip(batch.column("row").to_pylist(), batch.column("chain").to_pylist(), strict=True):
            keys.append(key)
            chains.append(np.frombuffer(chain, np.uint16))
            size += len(chains[-1])
            if size >= tokens:
                yield keys, chains
                keys, chains, size = [], [], 0
    if keys:
        yield keys, chains


def train(rows: DataFrame, frequency: np.ndarray) -> Model:
    """Baum-Welch over growing shares of the texts, in the end over all of them.

    Long texts count as segments of SEGMENT symbols here. Each partition sends one row for each symbol it has seen.
    """
    model, share = Model.first(frequency), (frequency + 1e-3) / (frequency + 1e-3).sum()
    names = [f"s{k}" for k in range(STATES)]
    for part in SHARES:
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = None
            for _, chains in _chains(batches, TRAIN_TOKENS):
                for pieces in _segments(chains):
                    new = expected_counts(shared.value, pieces)
                    sums = new if sums is None else [a + b for a, b in zip(sums, new, strict=True)]
            if sums is not None:
                start, move, emit = sums
                seen = np.flatnonzero(emit.any(1))
                items = np.concatenate([seen, -1 - np.arange(STATES), [-1 - STATES]])
                values = np.concatenate([emit[seen], move, start[None]])
                yield pa.RecordBatch.from_arrays([pa.array(items), *(pa.array(v) for v in values.T)], ["item", *names])

        chosen = rows.where(F.pmod(F.xxhash64("row"), F.lit(part)) == 0)
        added = chosen.mapInArrow(count, ", ".join(["item long", *(f"{n} double" for n in names)]))
        added = added.groupBy("item").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        if added.num_rows:
            item, values = np.array(added.column("item")), np.stack([np.array(added.column(n)) for n in names], axis=1)
            emit = np.zeros_like(model.emit)
            emit[item[item >= 0]] = values[item >= 0]
            rest = values[item < 0][np.argsort(-item[item < 0])]
            model = Model.from_counts(rest[STATES], rest[:STATES], emit, share)
    return model


def _segments(chains: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    pieces, size = [], 0
    for chain in chains:
        for at in range(0, len(chain), SEGMENT):
            pieces.append(chain[at : at + SEGMENT])
            size += len(pieces[-1])
            if size >= TRAIN_TOKENS:
                yield pieces
                pieces, size = [], 0
    if pieces:
        yield pieces
