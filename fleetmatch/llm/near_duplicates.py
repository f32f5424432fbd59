"""Near-duplicate documents: a similarity join on word shingles, filtered under several token orders.

Two sets with a Jaccard similarity of at least t share k tokens among the first n - ceil(t * n) + k of each set,
whatever total order sorts the tokens. One order therefore finds every linked pair. Further orders shrink the list
before any sets are compared: a true pair must share as many prefix tokens under each of them.

* k is SHARED_LEAST, or ceil(t * n) for smaller sets. Long texts often share a token or two by chance, so with k = 1
  most pairs would be false, and their number would grow with the square of the table.
* All orders put shingles that many documents share last, so that licence lines and quoted passages rarely reach a
  prefix. Which shingles count as common affects the cost only, never the result.
* Documents with equal sets are one node from the start.
* A prefix token of more than PAIR_LIMIT sets is not paired up row by row. Its sets go to blocks of bounded size,
  each pair of blocks is compared as matrices in one task, and only a spanning forest of the links comes back.
* Sets and tokens are compared by 64-bit hashes. At 10**10 different documents, about three pairs of them are
  expected to be taken for equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch.llm.components import components
from fleetmatch.llm.frequent import most_frequent
from fleetmatch.llm.shingles import mix, shingle_sets
from fleetmatch.llm.storage import stored

COMMON_LEAST = 16
COMMON_MOST = 250_000
COUNT_BLOCK = 4_000_000
SHARED_LEAST = 4
PAIR_LIMIT = 100
BLOCK_SETS = 1_000
BLOCK_TOKENS = 500_000
FURTHER_ORDERS = (2, 3)
BITMAP_BITS = 1 << 24


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of at least percent / 100.

    docs: columns doc_id (integer) and text; others are ignored.
    Returns a row per input row: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that
    links lead to, its own included.

    A null or blank text has an empty set, which links with nothing. A row without doc_id has a null component and
    links with nothing. Rows that repeat a doc_id each keep their own text. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))
    sets = stored(
        docs.mapInArrow(_sets(words, percent, common), "doc_id long, n_shingles long, set_key long, prefix array<long>, filters binary"),
        "shingle-sets",
    )
    known = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    one = known.groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    index = one.select("set_key", "n", F.explode("prefix").alias("token"))
    holders = F.count("*").over(Window.partitionBy("token"))
    shared = stored(index.withColumn("holders", holders).where("holders > 1"), "shared-prefixes")
    crowded = shared.where(F.col("holders") > PAIR_LIMIT).drop("holders")

    pairs = _pairs(shared.where(F.col("holders") <= PAIR_LIMIT), percent)
    filters = known.select("set_key", "filters").dropDuplicates(["set_key"])
    pairs = stored(_tested(pairs, filters, _share_prefixes(percent)), "candidate-pairs")
    tokens = _sets_again(docs, pairs.select(F.explode(F.array("a", "b")).alias("set_key")).union(crowded.select("set_key")), words)
    pairs = _tested(pairs, tokens, _linked(percent))
    links = pairs.union(_crowded_links(crowded, tokens, percent))

    roots = components(links).withColumnRenamed("node", "set_key")
    node = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key"))
    named = stored(known.join(roots, "set_key", "left").groupBy(node.alias("node")).agg(F.min("doc_id").alias("component_id")), "component-names")
    return (
        sets.join(roots, "set_key", "left")
        .withColumn("node", node)
        .join(named, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the most widely shared shingles, at most COMMON_MOST of them.

    Each block of documents reports the shingles that at least two of its documents hold, so all documents are
    counted but shingles of a single document are never shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate(block)
            block.clear()
            tokens.sort()
            # Few tokens repeat, so only the second and later ones of each are counted.
            found, n = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n + 1)], ["token", "n"])

        for batch in batches:
            for tokens in shingle_sets(batch.column(0), words):
                block.append(tokens)
                size += len(tokens)
                if size >= COUNT_BLOCK:
                    yield flush()
                    size = 0
        if block:
            yield flush()

    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= COMMON_LEAST), "common-shingles")
    chosen = most_frequent(counts.withColumnRenamed("token", "key"), COMMON_MOST).column("key")
    return np.sort(np.array(chosen, np.int64).view(np.uint64))


def _order(tokens: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of the tokens under one of the global orders."""
    late = np.zeros(len(tokens), np.uint64)
    if len(common):
        late[common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens] = 1
    return (mix(tokens, order) >> np.uint64(1)) | (late << np.uint64(63))


def _least_shared(n: int, percent: int) -> int:
    """How many prefix tokens a set of n tokens shares with any set that it is linked to and that is no smaller."""
    return min(SHARED_LEAST, -(-percent * n // 100))


def _prefix(tokens: np.ndarray, common: np.ndarray, order: int, percent: int) -> np.ndarray:
    keep = len(tokens) - -(-percent * len(tokens) // 100) + _least_shared(len(tokens), percent)
    keys = _order(tokens, common, order)
    return tokens[np.argpartition(keys, keep - 1)[:keep]] if keep < len(tokens) else tokens


def _key(tokens: np.ndarray) -> int:
    """One hash for a whole set."""
    if not len(tokens):
        return 0
    return int(mix(mix(tokens, 11).sum(keepdims=True) + np.uint64(len(tokens)), 12).view(np.int64)[0])


def _sets(words: int, percent: int, common):
    """Size, key and first prefix of each set, and its prefixes under the further orders in 32-bit form.

    Equal tokens stay equal when shortened, so a shortened prefix never hides a shared token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes, filters = [], [], [], []
            for tokens in shingle_sets(batch.column("text"), words):
                sizes.append(len(tokens))
                keys.append(_key(tokens))
                orders = [_prefix(tokens, common.value, k, percent) if len(tokens) else tokens for k in (1, *FURTHER_ORDERS)]
                prefixes.append(orders[0])
                filters.append(np.concatenate(orders[1:]).astype(np.uint32).tobytes())
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.ListArray.from_arrays(ends, flat),
                    pa.array(filters, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "prefix", "filters"],
            )

    return run


def _pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share enough prefix tokens and whose sizes allow the similarity."""
    a, b = (shared.select("token", F.col("set_key").alias(k), F.col("n").alias(f"n_{k}")) for k in "ab")
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    least = F.least(F.lit(SHARED_LEAST), F.ceil(F.least("n_a", "n_b") * percent / 100)).alias("least")
    pairs = a.join(b, "token").where((F.col("a") < F.col("b")) & fits)
    return pairs.groupBy("a", "b", least).count().where("count >= least").select("a", "b")


def _tested(pairs: DataFrame, sets: DataFrame, test) -> DataFrame:
    """The pairs that pass a test on what the second column of sets holds for both."""
    key, column = sets.columns
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col(key).alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs.mapInArrow(test, "a long, b long")


def _sets_again(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the wanted keys, hashed anew from the texts instead of being kept for all documents.

    A bitmap of fixed size says which sets may be wanted, so the texts themselves are never shuffled. Sets it lets
    through without need cost space but match no pair.
    """
    slot = 32_768  # bits in one value of bitmap_construct_agg
    bit = wanted.select(F.pmod("set_key", F.lit(BITMAP_BITS)).alias("bit"))
    parts = bit.groupBy(F.floor(F.col("bit") / slot)).agg(F.bitmap_construct_agg(F.col("bit") % slot))
    bitmap = np.zeros((BITMAP_BITS // slot, slot // 8), np.uint8)
    for place, bits in parts.collect():
        bitmap[place] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value, bitorder="little")
        for batch in batches:
            keys, sets = [], []
            for tokens in shingle_sets(batch.column("text"), words):
                if len(tokens) and bits[(key := _key(tokens)) % BITMAP_BITS]:
                    keys.append(key)
                    sets.append(tokens.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["set_key", "tokens"])

    found = docs.where("doc_id IS NOT NULL").select("text").mapInArrow(run, "set_key long, tokens binary")
    return stored(found.dropDuplicates(["set_key"]), "candidate-sets")


def _kept(batch: pa.RecordBatch, test) -> pa.RecordBatch:
    good = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True)]
    return batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _common_size(x: np.ndarray, y: np.ndarray) -> int:
    both = np.concatenate((x, y))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _share_prefixes(percent: int):
    def test(x, y) -> bool:
        parts = (np.split(np.frombuffer(s, np.uint32), len(FURTHER_ORDERS)) for s in (x, y))
        # A prefix is no longer than its set, so its length never asks for too much.
        return all(np.isin(p, q).sum() >= _least_shared(min(len(p), len(q)), percent) for p, q in zip(*parts, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _kept(batch, test)

    return run


def _linked(percent: int):
    def test(x, y) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        same = _common_size(x, y)
        return 100 * same >= percent * (len(x) + len(y) - same)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _kept(batch, test)

    return run


def _crowded_links(crowded: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links among the sets that share a very frequent prefix token, as a spanning forest for each pair of blocks.

    Linked sets have sizes in the same class or in neighbouring ones, so each set joins its own class and the next.
    """
    size_class = F.floor(F.log("n") / F.log(F.lit(100 / percent))) if percent < 100 else F.col("n")
    rows = crowded.select("token", "set_key", "n", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
    need = F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_TOKENS)
    blocks = rows.groupBy("token", "size_class").agg(F.ceil(need).alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), "blocks")
    rows = rows.join(blocks, ["token", "size_class"]).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("token", "size_class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_key")

    def compare(group: pa.Table) -> pa.Table:
        keys = np.array(group.column("b"), np.int64)
        return pa.table(dict(zip("ab", forest(keys, [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("of_b")], percent), strict=True)))

    # Named as in _tested, so that both joins read one shuffle of the sets.
    joined = rows.withColumnRenamed("set_key", "b").join(tokens.select(F.col("set_key").alias("b"), F.col("tokens").alias("of_b")), "b")
    return joined.groupBy("token", "size_class", "low", "high").applyInArrow(compare, "a long, b long")


def forest(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each set to the smallest-placed set that links lead to, comparing all of them at once."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = held[columns] > 1
    rows, columns = rows[often], np.unique(columns[often], return_inverse=True)[1]
    same = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(columns.max(initial=-1)) + 1, 2048):
        part = (columns >= first) & (columns < first + 2048)
        matrix = np.zeros((len(sets), 2048), np.float32)
        matrix[rows[part], columns[part] - first] = 1
        same += matrix @ matrix.T
    linked = 100 * same >= percent * (sizes[:, None] + sizes[None, :] - same)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label[None, :], len(sets)).min(axis=1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(sets))
    return keys[moved], keys[label[moved]]
