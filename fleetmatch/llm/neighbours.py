"""Nearest neighbours of vectors through a forest of random-projection trees.

A tree splits the vectors at the median of their projection on a line between two groups of them. The trees are
fitted on a bounded sample and then take in every vector. A query walks all trees through one priority queue: the
leaf visited next, in whatever tree, is the one whose splits the query comes closest to crossing. The distances to
all vectors of the visited leaves are then exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
LEAVES = 128
LEAST_LEAF = 16
VISITS = 96
FIT_ROWS = 20_000
BLOCK_ROWS = 4_096


@dataclass
class Tree:
    """Inner nodes with a plane each; a child is an inner node from 0 on, or ~leaf."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64) if len(self.planes) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) >= self.offsets[node]
            at[inner] = self.children[node, side.astype(np.int64)]
        return ~at


def fit_tree(vectors: np.ndarray, random: np.random.Generator, leaves: int = LEAVES, least: int = LEAST_LEAF) -> Tree:
    planes, offsets, children = [], [], []
    count = 0
    most = max(least, -(-len(vectors) // leaves))

    def split(rows: np.ndarray) -> int:
        nonlocal count
        if len(rows) > most:
            plane = np.subtract(*vectors[random.choice(rows, 2)])
            for _ in range(3):
                along = vectors[rows] @ plane
                high = along >= np.median(along)
                if high.all():
                    break
                plane = vectors[rows[high]].mean(0) - vectors[rows[~high]].mean(0)
            along = vectors[rows] @ plane
            high = along >= np.median(along)
            if not high.all():
                node = len(planes)
                planes.append(plane / max(np.linalg.norm(plane), 1e-300))
                offsets.append(np.median(along) / max(np.linalg.norm(plane), 1e-300))
                children.append([0, 0])
                children[node][:] = split(rows[~high]), split(rows[high])
                return node
        count += 1
        return -count

    split(np.arange(len(vectors)))
    width = vectors.shape[1]
    return Tree(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2))


def visited_leaves(forest: list[Tree], query: np.ndarray, visits: int = VISITS) -> list[tuple[int, int]]:
    """The first leaves, as (tree, leaf), that a queue shared by all trees reaches."""
    found: list[tuple[int, int]] = []
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    along = [tree.planes @ query - tree.offsets for tree in forest]
    while queue and len(found) < visits:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = along[t][node]
            near, other = forest[t].children[node][:: -1 if margin >= 0 else 1]
            heapq.heappush(queue, (max(far, abs(margin)), t, int(other)))
            node = int(near)
        found.append((t, ~node))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, visits: int = VISITS) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance, from the leaves that it visits.

    vectors and queries: vec_id (integer) and embedding (array of numbers); other columns are ignored. Rows without
    vec_id, and vectors that are null, empty, zero or hold a null or non-finite number, take no part; nor do those
    whose length differs from that of the first vectors sampled. Repeated rows of a vec_id count once, with the
    smallest distance. A query is not its own neighbour. Ties go to the smaller vec_id.

    Returns query_id, rank from 1, vec_id and score, the distance in double precision.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("embedding").toArrow().column(0).to_pylist()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = len(sample[0])
    fitted = np.array([v for v in sample if len(v) == width])
    random = np.random.default_rng(7)
    forest = spark.sparkContext.broadcast([fit_tree(fitted, random) for _ in range(TREES)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.asarray(batch.column("embedding").flatten()).reshape(batch.num_rows, width)
                packed = pa.array([r.tobytes() for r in rows], pa.binary())
                for t, tree in enumerate(forest.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), t, np.int32)), pa.array(tree.leaves(rows).astype(np.int32)), batch.column("vec_id"), packed],
                        ["tree", "leaf", "vec_id", "vector"],
                    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, query in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                query = np.array(query)
                trees, leaves = zip(*visited_leaves(forest.value, query, visits), strict=True)
                n = len(trees)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trees, pa.int32()), pa.array(leaves, pa.int32()), pa.array([key] * n, pa.int64()), pa.array([query.tobytes()] * n, pa.binary())],
                    ["tree", "leaf", "vec_id", "vector"],
                )

    schema = "tree int, leaf int, vec_id long, vector binary"
    members = vectors.where(F.size("embedding") == width).mapInArrow(place, schema)
    asked = queries.where(F.size("embedding") == width).mapInArrow(visit, schema)
    members, asked = _in_blocks(members, asked)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if left.num_rows and right.num_rows:
            ids, rows = np.array(left.column("vec_id"), np.int64), _matrix(left.column("vector"))
            repeated = len(np.unique(ids)) < len(ids)
            for key, query in zip(right.column("vec_id").to_pylist(), _matrix(right.column("vector")), strict=True):
                score = np.sqrt(((rows - query) ** 2).sum(axis=1))
                other = np.flatnonzero(ids != key)
                best = other[np.lexsort((ids[other], score[other]))]
                if repeated:
                    best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                best = best[:k]
                out[0].append(np.full(len(best), key))
                out[1].append(ids[best])
                out[2].append(score[best])
        columns = [np.concatenate(x) if x else [] for x in out]
        return pa.table({n: pa.array(x, t) for n, x, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    keys = ["tree", "leaf", "member_block", "query_block"]
    found = members.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    numbers = F.col("embedding").cast("array<double>")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding")).where("vec_id IS NOT NULL")
    return rows.where(~bad & F.exists("embedding", lambda x: x != 0))


def _in_blocks(members: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cuts both sides of a leaf into blocks, so that vectors which no plane can separate still spread over tasks."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    # One row for each leaf of the forest: TREES * 2 * LEAVES at most.
    grid = F.broadcast(blocks(members, "members").join(blocks(asked, "queries"), ["tree", "leaf"]))
    own = F.xxhash64("vec_id")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("queries", "members")]
    members = members.join(grid, ["tree", "leaf"]).withColumn("member_block", F.pmod(own, "members")).withColumn("query_block", every[0])
    asked = asked.join(grid, ["tree", "leaf"]).withColumn("query_block", F.pmod(own, "queries")).withColumn("member_block", every[1])
    return members.drop("members", "queries"), asked.drop("members", "queries")
