"""Approximate nearest neighbours by balanced posting lists.

Every vector goes to the posting list of its nearest centroid; vectors near a boundary are
replicated to further lists.  A graph over the centroids, held in memory, finds the centroids
near a vector.  A query opens every list whose centroid is at most ``ratio`` times as far away
as the closest one, and compares itself with all vectors there.  The ratio is calibrated on a
sample to the recall asked for.  A query that finds too few vectors there, such as one that is
a centroid itself, opens more and more of the lists nearest to it, up to all.  Lists that outgrow a block are split, so a very common vector
never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dayledger.llm.vectors import best_columns, matrix, usable
from dayledger.session import new_work_dir, read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
RECALL = 0.98
# Centroids and ratio are fitted on about this many vectors, drawn by hash.
SAMPLE = 40_000
# As many lists as the square root of the number of vectors, up to this bound.
MOST_LISTS = SAMPLE // 8
LINKS = 24
BOUNDARY_RATIO, MOST_COPIES = 1.01, 4
BLOCK_ROWS = 2048
# Lists that a query opens which found too few vectors, and how many times more each further time.
WIDER, WIDEN = 32, 16


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows times a power of two that brings their largest component near 1, so that squares stay finite."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = scaled(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(vectors: np.ndarray, n: int, steps: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centroids of unit vectors; lists that stay empty take over part of the largest."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.permutation(len(vectors))[:n]]
    for _ in range(steps):
        owner = np.concatenate([np.argmax(vectors[at:at + 4096] @ centroids.T, axis=1)
                                for at in range(0, len(vectors), 4096)])
        sizes = np.bincount(owner, minlength=n)
        sums = np.stack([np.bincount(owner, vectors[:, d], n) for d in range(vectors.shape[1])], axis=1)
        empty = np.flatnonzero((sizes == 0) | (np.linalg.norm(sums, axis=1) == 0))
        crowded = np.argsort(-sizes[owner], kind="stable")
        sums[empty] = vectors[crowded[rng.integers(0, max(1, len(vectors) // 4), len(empty))]]
        centroids = unit(sums)
    return centroids


class CentroidGraph:
    """Unit centroids linked to their nearest others, searched best first."""

    def __init__(self, centroids: np.ndarray, links: int = LINKS):
        self.centroids = centroids.astype(np.float32)
        n = len(centroids)
        near = np.concatenate([
            np.argsort(-(self.centroids[at:at + 1024] @ self.centroids.T), axis=1)[:, :links]
            for at in range(0, n, 1024)])
        # A few links at random join regions that near links leave apart.
        far = np.random.default_rng(3).integers(0, n, (n, 4))
        self.links = np.concatenate([near, far], axis=1)
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 32)).astype(np.int64))

    def within(self, vectors: np.ndarray, ratio: float, most: int | None = None
               ) -> tuple[np.ndarray, np.ndarray]:
        """Row and centroid of all pairs at most ``ratio`` times as far apart as a row's nearest.

        ``most`` bounds the number of centroids for each row; the nearest go first.
        """
        n, found = len(self.centroids), []
        step = max(1, (1 << 22) // n)
        for at in range(0, len(vectors), step):
            row, column = self._within(vectors[at:at + step].astype(np.float32), ratio, most or n)
            found.append((row + at, column))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.int64))

    def closest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and centroid of each row's ``most`` nearest centroids, however far away."""
        step = max(1, (1 << 22) // len(self.centroids))
        found = [(row + at, column) for at in range(0, len(vectors), step) for row, column in [
            best_columns(vectors[at:at + step] @ self.centroids.T, most)]]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _within(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        far = np.float32(9)
        distance = np.full((len(vectors), len(self.centroids)), far)
        waiting = np.zeros(distance.shape, bool)
        distance[:, self.entries] = self._distance(vectors, self.centroids[self.entries][None])
        waiting[:, self.entries] = True
        while True:
            # Open the nearest centroid that waits, for rows where it can still matter.
            nearest = distance.min(axis=1)
            queue = np.where(waiting, distance, far)
            chosen = queue.argmin(axis=1)
            limit = np.partition(distance, min(most, distance.shape[1]) - 1, axis=1)[:, min(
                most, distance.shape[1]) - 1] if most < distance.shape[1] else far
            best = queue[np.arange(len(vectors)), chosen]
            rows = np.flatnonzero((best < far) & (best <= np.maximum(nearest * ratio, 1e-3))
                                  & (best <= limit))
            if not len(rows):
                break
            waiting[rows, chosen[rows]] = False
            links = self.links[chosen[rows]]
            new = distance[rows[:, None], links] == far
            distance[rows[:, None], links] = self._distance(vectors[rows], self.centroids[links])
            waiting[rows[:, None], links] |= new
        allowed = distance <= np.maximum(distance.min(axis=1) * ratio, 1e-3)[:, None]
        return best_columns(-distance, most, allowed)

    @staticmethod
    def _distance(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * np.einsum("vd,vnd->vn", vectors, np.broadcast_to(
            centroids, (len(vectors), *centroids.shape[1:]))), 0))


def fit_ratio(graph: CentroidGraph, vectors: np.ndarray, recall: float, k: int) -> float:
    """The smallest ratio that opens the lists of the share ``recall`` of true neighbours.

    In a sample neighbours lie further away than among all vectors, so this errs on the safe side.
    """
    asked = vectors[:512]
    centroids = graph.centroids.astype(np.float64)
    scores = asked @ vectors.T
    np.fill_diagonal(scores, -2)
    row, column = best_columns(scores, k)
    owner = np.argmax(vectors[column] @ centroids.T, axis=1)
    distance = np.sqrt(np.maximum(2 - 2 * asked @ centroids.T, 1e-9))
    ratios = distance[row, owner] / distance.min(axis=1)[row]
    return float(np.quantile(ratios, recall)) if len(ratios) else 2.0


def _assign(graph: CentroidGraph, width: int, ratio: float | None, most: int | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 4096) for b in batches for at in range(0, len(b), 4096)):
            vectors = unit(matrix(batch.column("vector"), width))
            row, column = graph.closest(vectors, most) if ratio is None else graph.within(vectors, ratio, most)
            yield pa.record_batch({"list": column.astype(np.int32), "vec_id": batch.column("vec_id").take(
                pa.array(row)), "vector": batch.column("vector").take(pa.array(row))})
    return run


def _pack(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("list").to_numpy(False)
            ids = batch.column("vec_id").to_numpy(False).astype(np.int64)
            vectors = matrix(batch.column("vector"), width)
            edges = np.flatnonzero(np.diff(lists, prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                for at in range(start, end, BLOCK_ROWS):
                    part = slice(at, min(at + BLOCK_ROWS, end))
                    order = np.argsort(ids[part], kind="stable")
                    yield pa.record_batch({
                        "list": pa.array([lists[at]], pa.int32()),
                        "ids": pa.array([ids[part][order].tobytes()], pa.binary()),
                        "vectors": pa.array([vectors[part][order].tobytes()], pa.binary())})
    return run


def _posting_blocks(vectors: DataFrame, graph: CentroidGraph, width: int, ratio: float | None,
                    most: int | None, name: str) -> DataFrame:
    """Blocks of the vectors of one list each; a list larger than a block has several.

    Without a ``ratio`` a vector goes to its ``most`` nearest lists.
    """
    spark = vectors.sparkSession
    stored = new_work_dir(spark, name)
    vectors.select("vec_id", "vector").mapInArrow(
        _assign(graph, width, ratio, most), "list int, vec_id bigint, vector array<double>"
    ).write.parquet(stored)
    members = spark.read.parquet(stored)
    parts = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), "parts").alias("part")
    return (members.join(parts, "list").select("list", "vec_id", "vector", part)
            .repartition("list", "part").sortWithinPartitions("list", "part").drop("part")
            .mapInArrow(_pack(width), "list int, ids binary, vectors binary"))


def _compare(k: int, width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            asked, ids = np.frombuffer(pair["q_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
            queries = np.frombuffer(pair["q_vectors"]).reshape(-1, width)
            vectors = np.frombuffer(pair["vectors"]).reshape(-1, width)
            # Rounding makes copies tie whatever their place in the matrix product.
            scores = np.round(unit(queries) @ unit(vectors).T, 12)
            row, column = best_columns(scores, k, asked[:, None] != ids[None, :])
            yield pa.record_batch({"query_id": asked[row], "vec_id": ids[column],
                                   "score": cosine(queries[row], vectors[column])})
    return run


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the rows of two matrices; the same vectors always give the same double."""
    a, b = scaled(a), scaled(b)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL
            ) -> DataFrame:
    """Each query's ``k`` nearest rows by cosine, ties to the smaller id; recall is approximate.

    Both tables hold a unique ``vec_id`` and ``vector`` (an array of finite doubles, not all
    zero).  A query never finds its own id.  If there are fewer than ``k`` other rows, all are returned.
    A shorter vector counts as filled up with zeros.  Other columns are ignored; no rows give none.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size["n"], size["width"] or 1
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, SAMPLE / max(n, 1)))
    sample = matrix(vectors.filter(share).select("vector").limit(2 * SAMPLE).toArrow()
                    .column("vector").combine_chunks(), width)
    sample = unit(sample) if len(sample) else np.eye(1, width)
    graph = CentroidGraph(fit_centroids(sample, max(1, min(int(n**0.5), MOST_LISTS, len(sample)))))
    ratio = fit_ratio(graph, sample, recall, k)
    postings = _posting_blocks(vectors, graph, width, BOUNDARY_RATIO, MOST_COPIES, "postings")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    spark, stored = vectors.sparkSession, new_work_dir(vectors.sparkSession, "neighbours")
    lists, opened, complete = len(graph.centroids), 0, []
    while True:
        asked = _posting_blocks(queries, graph, width, None if opened else ratio, opened or None, "posting-queries")
        pairs = postings.join(asked.withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"}), "list")
        (pairs.mapInArrow(_compare(k, width), "query_id bigint, vec_id bigint, score double")
         .dropDuplicates(["query_id", "vec_id"])
         .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.parquet(f"{stored}/lists-{opened}"))
        found = spark.read.parquet(f"{stored}/lists-{opened}")
        full = found.filter(F.col("rank") == k).select("query_id")
        queries = queries.join(full.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti")
        last = opened == lists or queries.isEmpty()
        complete.append(found if last else found.join(full, "query_id", "left_semi"))
        if last:
            return reduce(DataFrame.unionByName, complete)
        opened = min(lists, opened * WIDEN or WIDER)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every 50th embedding."""
    table = read_table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.exists("vector", lambda x: x != 0))
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
