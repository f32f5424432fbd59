"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words are points by how often each letter occurs in them. Replacing a letter takes one letter away and adds one;
inserting a letter adds one. So the words near to a word lie in a small box around its point: those of equal length,
and those that are one letter longer. A k-d tree for each length sends a word only to the parts that its box touches,
first to the cells that the words are dealt to as tasks, then to small groups inside each cell. What is left is compared
letter by letter, so the result is exact.

The tree that forms the cells is learnt from SAMPLE_WORDS words; every word is searched and found whatever the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.llm.storage import stored

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SAMPLE_WORDS = 100_000
SAMPLE_LETTERS = 256
SAMPLE_LEAF = 20
CELL_WORDS = 20_000
GROUP_WORDS = 48
PAIRS_AT_ONCE = 4_000_000
# The 26 letters have a place each; the accented ones share the other six.
PLACES = 32
PLACE = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])


def letter_runs(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """Words of at least least_length letters in the texts, A to Z in lower case: columns doc_id and word.

    A word is a run of letters that is as long as possible; letters are A to Z and those from U+00C0 to U+00FF.
    A null text has none.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Leads each word to the spelling that it is probably a variant of.

    words: column word, one row for each occurrence, of letters as in letter_runs. Words of fewer than least_length
    letters or fewer than least_count occurrences, nulls and words with other characters are left out.
    Returns a row per distinct word: word, n (its occurrences), n_near (words that one inserted, deleted or replaced
    letter leads to), form (the most frequent of them, or the first by code points among equals, if it occurs at least
    times as often; else null), form_n (occurrences of form) and root (the word at the end of the chain of forms, the word
    itself if it has none). An empty table gives an empty result.
    """
    usable = (F.length("word") >= least_length) & F.col("word").rlike(rf"^{LETTER}+\z")
    counts = words.where(usable).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = stored(counts, "word-counts")
    found = _near_words(counts).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    near_n = -F.col("best.rank")
    form = F.when(near_n >= F.col("n") * times, F.struct(F.col("best.near").alias("form"), near_n.alias("form_n")))
    table = counts.join(found, "word", "left").withColumn("led", form)
    table = stored(
        table.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "led.form", "led.form_n"), "word-forms"
    )
    return table.join(_roots(table), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(table: DataFrame) -> DataFrame:
    """The end of each chain of forms. Each round doubles the steps taken, and counts grow along a chain."""
    ends = table.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    further = 1
    while further:
        ends = stored(ends, "spelling-roots")
        next_ = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = ends.join(next_, "root", "left_semi").count()
        if further:
            ends = ends.join(next_, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return ends


def _near_words(counts: DataFrame) -> DataFrame:
    """Near words by cell: word, n_near and the most frequent one as near and near_n. A word may have several rows."""
    trees = counts.sparkSession.sparkContext.broadcast(_cells(counts))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, letters in _by_length(batch.column("word")):
                points = letter_counts(letters)
                home = np.arange(len(rows))
                parts = [_dealt(trees.value, length, points, 0, 0, rows, home, True)]
                parts.append(_dealt(trees.value, length, points, 1, 1, rows, home, False))
                parts.append(_dealt(trees.value, length + 1, points, 0, 1, rows, home, False))
                for chosen, target, cells, blocks, is_point in parts:
                    columns = [pa.array(np.full(len(chosen), target)), pa.array(cells), pa.array(blocks), pa.array(np.full(len(chosen), is_point))]
                    taken = batch.take(pa.array(chosen))
                    yield pa.RecordBatch.from_arrays([*columns, taken.column("word"), taken.column("n")], ["length", "cell", "block", "is_point", "word", "n"])

    dealt = counts.mapInArrow(deal, "length long, cell long, block long, is_point boolean, word string, n long")
    return dealt.groupBy("length", "cell", "block").applyInArrow(_search, "word string, n_near long, near string, near_n long")


def _cells(counts: DataFrame) -> dict[int, tuple[LetterTree, list[int]]]:
    """For each length, a tree whose leaves are cells, and the number of blocks that each cell is cut into.

    Only a cell whose words have all the same letters needs more than one block.
    """
    total = counts.count()
    sample = counts.where(F.length("word") <= SAMPLE_LETTERS).select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).toArrow()
    leaf = max(SAMPLE_LEAF, CELL_WORDS * len(sample) // max(total, 1))
    cells = {}
    for length, _, letters in _by_length(sample.column("word").combine_chunks()):
        tree = LetterTree(letter_counts(letters), leaf)
        cells[length] = tree, [-(-len(rows) // (2 * leaf)) for rows in tree.leaves]
        tree.leaves = [rows[:0] for rows in tree.leaves]
    return cells


def _dealt(trees, length: int, points: np.ndarray, lose: int, gain: int, rows: np.ndarray, home: np.ndarray, is_point: bool):
    """Rows, cells and blocks for the cells of one length that words reach."""
    if length not in trees:
        return rows, length, np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), is_point
    tree, blocks = trees[length]
    chosen, cells, places = [rows[:0]], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for leaf, found in tree.reach(points, lose, gain):
        n = blocks[leaf]
        # Each block of words meets each block of searches once.
        own = home[found] % n
        for other in range(n):
            chosen.append(rows[found])
            cells.append(np.full(len(found), leaf))
            places.append(own * n + other if is_point else other * n + own)
    return np.concatenate(chosen), length, np.concatenate(cells), np.concatenate(places), is_point


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length: the length, their rows, and their letters as a matrix of Latin-1 codes."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(rows)).to_pylist()).encode("latin-1")
        yield int(length), rows, np.frombuffer(text, np.uint8).reshape(len(rows), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of PLACES letters occurs in each row."""
    places = PLACE[letters] + PLACES * np.arange(len(letters))[:, None]
    return np.bincount(places.ravel(), minlength=PLACES * len(letters)).reshape(-1, PLACES).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts. Leaves hold row numbers; a leaf is larger than asked only if its rows are alike."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._build(points, np.arange(len(points)), leaf)

    def _build(self, points: np.ndarray, rows: np.ndarray, leaf: int):
        if len(rows) > leaf:
            own = points[rows]
            middle = np.partition(own, len(rows) // 2, axis=0)[len(rows) // 2]
            cuts = np.concatenate((middle, middle - 1))
            below = np.concatenate(((own <= middle).sum(0), (own < middle).sum(0)))
            best = int(np.argmin(np.abs(2 * below - len(rows))))
            if 0 < below[best] < len(rows):
                letter, most = best % PLACES, int(cuts[best])
                left = own[:, letter] <= most
                return letter, most, self._build(points, rows[left], leaf), self._build(points, rows[~left], leaf)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def reach(self, points: np.ndarray, lose: int, gain: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the points that get into its box by losing and gaining at most so many letters."""
        n = len(points)
        waiting = [(self.root, np.arange(n), np.full(n, lose, np.int32), np.full(n, gain, np.int32), {}, {})]
        while waiting:
            node, rows, lose_, gain_, low, high = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, most, left, right = node
            count = points[rows, letter]
            # What an earlier cut at the same letter has cost already is not paid again.
            over = np.maximum(count - most, 0)
            if letter in high:
                over -= np.maximum(count - high[letter], 0)
            under = np.maximum(most + 1 - count, 0)
            if letter in low:
                under -= np.maximum(low[letter] - count, 0)
            stay, cross = over <= lose_, under <= gain_
            waiting.append((left, rows[stay], (lose_ - over)[stay], gain_[stay], low, high | {letter: most}))
            waiting.append((right, rows[cross], lose_[cross], (gain_ - under)[cross], low | {letter: most + 1}, high))


def _marks(points: np.ndarray) -> np.ndarray:
    """A bit for the first and one for the second of each letter, so that near words differ in two bits at most."""
    return np.packbits(np.concatenate((points > 0, points > 1), axis=1), axis=1).view(np.uint64).ravel()


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether a letter put into each row of short gives that of long."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1)[:, ::-1]
    return (start | end).all(1)


def _search(group: pa.Table) -> pa.Table:
    """Finds the near words among the words and searches of one block of a cell."""
    group = group.combine_chunks()
    is_point = group.column("is_point").to_numpy()
    length = group.column("length")[0].as_py()
    words, n = group.column("word").combine_chunks(), group.column("n").to_numpy()
    targets = np.flatnonzero(is_point)
    pairs = [np.zeros((2, 0), np.int64)]
    if len(targets):
        letters = next(_by_length(words.take(pa.array(targets))))[2]
        points = letter_counts(letters)
        tree, marks = LetterTree(points, GROUP_WORDS), _marks(points)
        searches = np.flatnonzero(~is_point)
        for size, own, asked in _by_length(words.take(pa.array(searches))):
            same = size == length
            from_, asked_marks = letter_counts(asked), _marks(letter_counts(asked))
            test = one_replaced if same else one_inserted
            for leaf, rows in tree.reach(from_, int(same), 1):
                near = tree.leaves[leaf]
                step = max(1, PAIRS_AT_ONCE // len(near))
                for part in (rows[k : k + step] for k in range(0, len(rows), step)):
                    a, b = np.nonzero(np.bitwise_count(asked_marks[part][:, None] ^ marks[near][None, :]) <= 1 + same)
                    a, b = part[a], near[b]
                    good = test(asked[a], letters[b])
                    a, b = searches[own[a[good]]], targets[b[good]]
                    pairs.append(np.stack((a, b)))
                    if not same:
                        pairs.append(np.stack((b, a)))
    word, near = np.concatenate(pairs, axis=1)
    # The best near word comes first: the most frequent, then the first by code points.
    place = np.empty(len(words), np.int64)
    place[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    word, first, count = np.unique(word, return_index=True, return_counts=True)
    best = pa.array(near[first])
    return pa.table({"word": words.take(pa.array(word)), "n_near": count, "near": words.take(best), "near_n": n[near[first]]})
