"""Toxicity scores of texts by a factorization machine over hashed terms.

A text is the set of its terms: its words without punctuation, and the first four, five and six bytes of longer words,
so that inflected forms of a known word count too. The machine weighs each term and each pair of terms, the pair's
weight being the product of two short vectors. A pair may thus tell more than its terms do alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.llm.frequent import most_frequent
from fleetmatch.llm.shingles import GROUP_BYTES, hashed_words, mix, text_bytes

FIT_ROWS = 20_000
HEADS = (4, 5, 6)
CANDIDATES = 20_000
LEAST_TOXIC = 10
LEAST_RATIO = 2.5
# How much likelier, as a logarithm, a count must be than under the rate of the other texts to be no chance.
LEAST_GAIN = 8
PAIRED_TERMS = 1_000
FACTORS = 4
STEPS = 400
THRESHOLD = 0.7

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[128:] = True


def term_sets(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct terms of each text as sorted hashes, only those in the sorted array known if it is given."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES)) - 1)
        part, starts = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        terms, rows = [], []
        for head in (0, *HEADS):
            hashes, at = hashed_words(part, starts, ~_LETTERS, head)
            hashes, places = mix(hashes, head), np.repeat(np.arange(stop - row), np.diff(at))
            if known is not None:
                hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
                hashes, places = hashes[hit], places[hit]
            terms.append(hashes)
            rows.append(places)
        terms, rows = np.concatenate(terms), np.concatenate(rows)
        order = np.argsort(rows, kind="stable")
        for found in np.split(terms[order], np.cumsum(np.bincount(rows, minlength=stop - row))[:-1]):
            yield np.unique(found)
        row = stop


@dataclass
class FactorizationMachine:
    """terms: sorted hashes; weights and factors belong to them; base is the score of a text without any of them."""

    terms: np.ndarray
    base: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities that the texts are toxic."""
        sums = []
        for found in term_sets(texts, self.terms):
            at = np.searchsorted(self.terms, found)
            vectors = self.factors[at]
            pairs = ((vectors.sum(0) ** 2) - (vectors**2).sum(0)).sum() / 2
            sums.append(self.base + self.weights[at].sum() + pairs)
        return 1 / (1 + np.exp(-np.clip(np.array(sums), -50, 50)))


def least_toxic(texts: int) -> int:
    """How many toxic texts must hold a term, by the number of toxic texts there are."""
    return min(LEAST_TOXIC, max(2, texts // 10))


def _ratio_and_gain(good: np.ndarray, bad: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many times as large a share of the toxic texts as of the others holds something, and how sure that is."""
    expected = toxic.sum() * (good + 0.5) / max(1, len(toxic) - toxic.sum())
    ratio = bad / np.maximum(expected, 1e-9)
    return ratio, np.where(ratio > 1, bad * np.log(np.maximum(ratio, 1)) - bad + expected, 0)


def paired_terms(texts: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Terms of pairs that tell toxic texts LEAST_RATIO times better than either term does.

    Such terms are themselves more frequent in toxic texts, so the PAIRED_TERMS surest of those are tried.
    """
    tried = np.argsort(-gain, kind="stable")[:PAIRED_TERMS]
    tried = tried[gain[tried] >= LEAST_GAIN]
    place = np.full(len(ratio), -1)
    place[tried] = np.arange(len(tried))
    good, bad = both = np.zeros((2, len(tried), len(tried)))
    for mark in (0, 1):
        rows = np.flatnonzero(toxic == mark)
        for at in range(0, len(rows), 2_000):
            held = np.zeros((min(2_000, len(rows) - at), len(tried)), np.float32)
            for k, row in enumerate(rows[at : at + 2_000]):
                found = place[texts[row]]
                held[k, found[found >= 0]] = 1
            both[mark] += held.T @ held
    ratios, gains = _ratio_and_gain(good, bad, toxic)
    telling = (bad >= least_toxic(toxic.sum())) & (gains >= LEAST_GAIN)
    telling &= ratios >= LEAST_RATIO * np.maximum(ratio[tried][:, None], ratio[tried])
    return tried[telling.any(axis=1)]


def fit_machine(terms: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray) -> FactorizationMachine:
    """Fits the machine to texts given as arrays of distinct indexes into terms, by gradient steps over all of them.

    Keeps terms that enough toxic texts hold, and LEAST_RATIO times as large a share of the toxic texts as of the
    others, and terms that do so in pairs. Terms in fewer than LEAST_TOXIC toxic texts must also be beyond chance.
    """
    texts = [t.astype(np.int32, copy=False) for t in texts]
    good, bad = counts = np.zeros((2, len(terms)), np.int64)
    for text, mark in zip(texts, toxic.tolist(), strict=True):
        counts[mark][text] += 1
    ratio, gain = _ratio_and_gain(good, bad, toxic)
    enough = (bad >= LEAST_TOXIC) | ((bad >= least_toxic(toxic.sum())) & (gain >= LEAST_GAIN))
    kept = np.union1d(np.flatnonzero(enough & (ratio >= LEAST_RATIO)), paired_terms(texts, toxic, ratio, gain))
    place = np.full(len(terms), -1)
    place[kept] = np.arange(len(kept))
    held = [found[found >= 0] for found in (place[t] for t in texts)]
    rows = np.repeat(np.arange(len(held)), [len(h) for h in held])
    columns = np.concatenate([*held, np.zeros(0, np.int64)])

    # Texts without any kept term are all alike: two weighted rows stand for them.
    full, rows = np.unique(rows, return_inverse=True)
    size = len(full) + 2
    by_row = lambda values: np.bincount(rows, values, size)
    by_term = lambda values: np.bincount(columns, values, len(kept))
    y = np.concatenate([toxic[full], [0, 1]]).astype(float)
    rest = np.bincount(np.delete(toxic, full), minlength=2)
    weight = np.concatenate([np.ones(len(full)), rest + 0.5]) / (len(toxic) + 1)

    random = np.random.default_rng(3)
    state = [np.zeros(1), np.zeros(len(kept)), random.normal(0, 0.05, (len(kept), FACTORS))]
    means, squares = [0.0] * 3, [0.0] * 3
    for step in range(1, STEPS + 1):
        base, w, v = state
        vectors = v[columns]
        sums = np.stack([by_row(c) for c in vectors.T], axis=1)
        out = base + by_row(w[columns]) + ((sums**2).sum(1) - by_row((vectors**2).sum(1))) / 2
        error = weight * (1 / (1 + np.exp(-np.clip(out, -50, 50))) - y)
        single = by_term(error[rows])
        paired = np.stack([by_term(c) for c in (error[rows, None] * sums[rows]).T], axis=1)
        slopes = [error.sum(keepdims=True), single + 1e-6 * w, paired - single[:, None] * v + 1e-5 * v]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope**2
            state[k] = state[k] - 0.05 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(terms[kept], float(state[0][0]), state[1], state[2])


def learn_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Learns from at most fit_rows labelled documents, picked by a hash of their ids.

    If there are more, each label makes up at least a tenth of them, as far as it has documents.
    docs: doc_id, text. labels: doc_id, toxic (0 or 1). Rows with a null in either column of labels are ignored.
    Without any labelled document, all texts score one half.
    """
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")).where("doc_id IS NOT NULL")
    counts = dict(marks.groupBy("toxic").count().collect())
    clean, bad = counts.get(0, 0), counts.get(1, 0)
    share = max(-(-fit_rows * bad // max(1, clean + bad)), fit_rows // 10)
    share = min(bad, share, fit_rows - min(clean, fit_rows // 10))
    pick = lambda mark, rows: marks.where(F.col("toxic") == mark).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    marks = pick(1, share).union(pick(0, fit_rows - share))
    # At most fit_rows rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([*term_sets(batch.column("text")), np.zeros(0, np.uint64)])
            keys, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    toxic = sample.where("toxic = 1").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    least = least_toxic(sample.where("toxic = 1").count())
    found = most_frequent(toxic.where(F.col("n") >= least), CANDIDATES).column("key")
    terms = np.sort(np.array(found, np.int64).view(np.uint64))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.searchsorted(terms, t).astype(np.int32).tobytes() for t in term_sets(batch.column("text"), terms)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, pa.binary())], ["toxic", "terms"])

    rows = sample.mapInArrow(match, "toxic long, terms binary").toArrow()
    texts = [np.frombuffer(t.as_buffer(), np.int32) for t in rows.column("terms")]
    return fit_machine(terms, texts, np.array(rows.column("toxic"), np.int64))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """Adds toxicity, from 0 to 1, to the rows; a column of that name is replaced. A null text counts as empty."""
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("toxicity", pa.array(shared.value.score(batch.column("text")), pa.float64()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*fields, "toxicity double"]))
