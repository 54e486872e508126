"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample and are small enough for every task; all
vectors are then filed under one leaf of each tree.  A query walks all trees at once with
one shared priority queue: the next node is always the one whose splits the query
violates least, whichever tree it is in.  How many leaves it takes is measured on the
sample, against brute force, so that hard data get more effort than easy data.  The vectors filed in the visited leaves are
ranked again by exact distance.

The trees don't grow with the table, so leaves do.  The task that searches a large leaf
splits it again with trees of its own, and measures there how far a query has to look.

Equal vectors are searched as one, so a vector that fills a third of the table costs as
much as any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored

SAMPLE_ROWS = 50_000        # vectors that the trees are fitted on, at most
TREES = 12
LEAF_SIZE = 48              # sampled vectors in a leaf, about
TARGET_RECALL = 0.96        # of the true neighbours within the sample, when setting the effort
TRIAL_QUERIES = 64
LARGE_LEAF = 8_000          # vectors from which on a leaf is split again
LEAF_TREES = 4
LEAF_RECALL = 0.98          # of the true neighbours within a large leaf
SEARCHED_TOGETHER = 50_000  # vectors of one tree, and queries, that meet in one task, about
SEED = 11


@dataclass(frozen=True)
class Forest:
    """Complete binary trees; node n has the children 2n+1 and 2n+2."""

    normals: np.ndarray         # trees x inner nodes x dimensions
    limits: np.ndarray          # trees x inner nodes
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = TREES, leaf_size: int = LEAF_SIZE, seed: int = SEED) -> "Forest":
        """Each node splits its vectors at the median of their projection on a random line."""
        rng = np.random.default_rng(seed)
        depth = max(0, int(np.ceil(np.log2(max(len(sample), 1) / leaf_size))))
        inner = 2 ** depth - 1
        normals = np.zeros((trees, inner, sample.shape[1]), np.float32)
        limits = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                own = sample[rows := members.pop(node)]
                line = _random_line(own, rng)
                along = own @ line
                limit = np.median(along) if len(own) else 0.0
                normals[tree, node], limits[tree, node] = line, limit
                right = along > limit
                members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
        return cls(normals, limits, depth)

    @property
    def leaves_per_tree(self) -> int:
        return 2 ** self.depth

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree, numbered over the whole forest."""
        trees, inner = self.limits.shape
        found = np.empty((len(vectors), trees), np.int64)
        for tree in range(trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                node = 2 * node + 1 + (along > self.limits[tree, node])
            found[:, tree] = tree * (inner + 1) + node - inner
        return found

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The leaves nearest to the query over all trees, by one shared queue.

        A node's priority is the squared distance by which the query is beyond the splits
        that lead to it.
        """
        trees, inner = self.limits.shape
        beyond = (self.normals @ query - self.limits).tolist()
        queue = [(0.0, tree, 0) for tree in range(trees)]
        found: list[int] = []
        while queue and len(found) < leaves:
            crossed, tree, node = heapq.heappop(queue)
            sides = beyond[tree]
            while node < inner:
                side = sides[node]
                near = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (crossed + side * side, tree, 4 * node + 3 - near))
                node = near
            found.append(tree * (inner + 1) + node - inner)
        return found

    def effort(self, sample: np.ndarray, k: int, recall: float = TARGET_RECALL) -> int:
        """Leaves that a query has to visit to find a share ``recall`` of its neighbours.

        Measured against brute force on the sample: every true neighbour is found at the
        first visit to any of its leaves.
        """
        filed = self.leaves(sample)
        total = self.limits.shape[0] * self.leaves_per_tree
        needed = []
        for at in range(0, len(sample), max(1, len(sample) // TRIAL_QUERIES)):
            apart = ((sample - sample[at]) ** 2).sum(axis=1)
            apart[at] = np.inf
            near = np.argsort(apart, kind="stable")[:min(k, len(sample) - 1)]
            order = np.empty(total, np.int64)
            order[self.visit(sample[at], total)] = np.arange(total)
            needed.append(order[filed[near]].min(axis=1))
        needed = np.concatenate(needed)
        enough = int(np.quantile(needed, recall)) + 1 if len(needed) else total
        # Visit at least as many leaves as k neighbours may lie in.
        return min(total, max(enough, 4 * k))


class LargeLeaf:
    """The vectors of one leaf, split again by a small forest."""

    def __init__(self, vectors: np.ndarray, k: int):
        own = vectors.astype(np.float32)
        self.forest = Forest.fit(own, trees=LEAF_TREES)
        self.visited = self.forest.effort(own, k, LEAF_RECALL)
        filed = self.forest.leaves(own)
        self.members = np.argsort(filed.ravel(), kind="stable") // filed.shape[1]
        self.ends = np.cumsum(np.bincount(filed.ravel(), minlength=LEAF_TREES * self.forest.leaves_per_tree))
        self.size = len(own)

    def near(self, query: np.ndarray) -> np.ndarray:
        """For every vector, whether it is in one of the small leaves nearest to the query."""
        found = np.zeros(self.size, bool)
        for leaf in self.forest.visit(query.astype(np.float32), self.visited):
            found[self.members[self.ends[leaf - 1] if leaf else 0:self.ends[leaf]]] = True
        return found


def _random_line(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random direction, drawn towards those in which the vectors spread most."""
    line = rng.standard_normal(vectors.shape[1]).astype(np.float32)
    if len(vectors) > 1:
        some = vectors[rng.choice(len(vectors), min(len(vectors), 500), replace=False)]
        some = some - some.mean(axis=0)
        for _ in range(3):
            turned = (some @ line) @ some
            if not turned.any():
                break
            line = turned / np.linalg.norm(turned)
    return line / np.linalg.norm(line)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: finite components, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float32) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, together: int = SEARCHED_TOGETHER,
            large_leaf: int = LARGE_LEAF) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.  ``score``
    is the Euclidean distance in double precision, and equal distances are ordered by
    ``vec_id``.  A query finds all other rows if they are at most ``k``.  Vectors that are
    NULL, zero, not finite, or not of the most common dimension take no part, nor do rows
    without an id.  Other columns are ignored.  About ``together`` vectors and as many
    queries meet in one task, and leaves of more than ``large_leaf`` vectors are split there.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("embedding") == (sizes[0]["n"] if sizes else 0))
    # Of equal vectors the k + 1 smallest ids can be a result: one may be the query itself.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    named = (rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    points = stored(named.select(F.col("ids")[0].alias("point"), "ids", "embedding"), "distinct-vectors")
    asked = stored(rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding")
                   .join(points, "embedding").select("query_id", "point"), "queries")

    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE_ROWS).select("embedding").toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors_sampled = np.stack(sample["embedding"].to_list()).astype(np.float32)
    forest = Forest.fit(vectors_sampled)
    leaves = forest.effort(vectors_sampled, k)
    # One task searches one subtree: a whole tree, or less if that is too many vectors.
    parts = max(1, points.count() // together)
    subtree = max(1, forest.leaves_per_tree // parts)
    # Leaves that are still too large, and large sets of queries, are shared out further.
    vector_shares, query_shares = -(-parts // forest.leaves_per_tree), max(1, -(-asked.count() // together))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.leaves(_matrix(batch.column("embedding")))
            copies = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel() // subtree), pa.array(found.ravel()),
                 batch.column("point").take(copies), batch.column("embedding").take(copies)],
                ["subtree", "leaf", "point", "embedding"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, subtrees, visited = [], [], []
            for row, query in enumerate(_matrix(batch.column("embedding"))):
                found = np.sort(forest.visit(query, leaves))
                firsts = np.flatnonzero(np.append(True, np.diff(found // subtree) != 0))
                rows += [row] * len(firsts)
                subtrees += (found[firsts] // subtree).tolist()
                visited += np.split(found, firsts[1:])
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(subtrees, pa.int64()), pa.array(visited, pa.list_(pa.int64())),
                 batch.column("point").take(taken), batch.column("embedding").take(taken)],
                ["subtree", "leaves", "asked", "embedding"])

    def search(filed: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest vectors of each query among those in the leaves that it visits."""
        order = np.argsort(filed["leaf"].to_numpy(), kind="stable")
        leaf, point = filed["leaf"].to_numpy()[order], filed["point"].to_numpy()[order]
        there = _matrix(filed["embedding"], np.float64)[order] if len(order) else np.zeros((0, 1))
        _, firsts, sizes = np.unique(leaf, return_index=True, return_counts=True)
        split = [(slice(first, first + size), LargeLeaf(there[first:first + size], k))
                 for first, size in zip(firsts, sizes) if size > large_leaf and asked.num_rows]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        queries = _matrix(asked["embedding"], np.float64) if asked.num_rows else []
        for name, here, visited in zip(asked["asked"].to_pylist(), queries, asked["leaves"]):
            wanted = np.isin(leaf, visited.values.to_numpy())
            for own_rows, large in split:
                if wanted[own_rows.start]:
                    wanted[own_rows] = large.near(here)
            score = np.sqrt(((there[wanted] - here) ** 2).sum(axis=1))
            own = point[wanted]
            best = np.lexsort((own, score))[:k + 1] if len(own) <= 4 * k else _smallest(score, own, k + 1)
            found.append((np.full(len(best), name), own[best], score[best]))
        return pa.table(dict(zip(("asked", "point", "score"), map(np.concatenate, zip(*found)))))

    embedding = points.schema["embedding"].dataType.simpleString()
    filed = points.select("point", "embedding").mapInArrow(
        file, f"subtree long, leaf long, point long, embedding {embedding}")
    # Queries with equal vectors are one search.
    searches = points.join(asked.select("point").distinct(), "point").select("point", "embedding")
    visits = searches.mapInArrow(walk, f"subtree long, leaves array<long>, asked long, embedding {embedding}")
    share = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    filed = filed.withColumn("v", share("point", vector_shares)).withColumn("q", every(query_shares))
    visits = visits.withColumn("q", share("asked", query_shares)).withColumn("v", every(vector_shares))
    cell = ["subtree", "v", "q"]
    scored = (filed.groupBy(*cell).cogroup(visits.groupBy(*cell))
              .applyInArrow(search, "asked long, point long, score double").distinct())
    by_point = Window.partitionBy("asked").orderBy("score", "point")
    near = (scored.withColumn("n", F.row_number().over(by_point)).where(F.col("n") <= k + 1)
            .join(points.select("point", "ids"), "point")
            .select("asked", "score", F.explode("ids").alias("vec_id")))
    by_id = Window.partitionBy("asked").orderBy("score", "vec_id")
    shared = stored(near.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).drop("n"), "nearest")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.withColumnRenamed("point", "asked").join(shared, "asked").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _smallest(score: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Places of the k smallest scores, ties by name."""
    bar = np.partition(score, k - 1)[k - 1]
    near = np.flatnonzero(score <= bar)
    return near[np.lexsort((names[near], score[near]))[:k]]


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
