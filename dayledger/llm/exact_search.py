"""Exact top-k inner products by a three-phase uniform threshold.

Vectors are cut into slices of components, and every slice scores on its own.

1. For each query, every block of rows takes the rows with the highest scores of each slice
   and adds up their full scores.  The k-th best of all these is a safe cutoff: no row of the
   final answer scores less.
2. The cutoff goes back to the blocks.  A row can only reach it if at least one slice reaches
   the cutoff divided by the number of slices, so only such rows are collected.
3. Their full scores are worked out exactly, and each block hands on its best k at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dayledger.llm.vectors import QUERY_ROWS, best_columns, blocks, unpack, usable
from dayledger.session import new_work_dir, read_table

NEIGHBOURS = 5
# Fewer slices let fewer rows through: a row has to reach a larger share in one of them.
SLICES = 2
QUERY_EVERY = 50
LEVELS = 256
# Sums of products below this are exact in double precision.
EXACT = 2.0**53
# Pairs of vectors that are multiplied at once.
PAIRS = 1 << 15

HITS = "query_id bigint, vec_id bigint, score bigint"


def _exact(queries: np.ndarray, rows: np.ndarray) -> bool:
    return np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < EXACT


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; they wrap as 64-bit integers where doubles are not exact."""
    if _exact(queries, rows):
        return (queries @ rows.T).astype(np.int64)
    return np.einsum("ij,kj->ik", queries.astype(np.int64), rows.astype(np.int64))


def full_scores(queries: np.ndarray, rows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The integer inner product of each pair of a query and a row, and of no others."""
    kind = np.float64 if _exact(queries, rows) else np.int64
    queries, rows = queries.astype(kind, copy=False), rows.astype(kind, copy=False)
    scores = np.empty(len(pairs[0]), np.int64)
    for at in range(0, len(scores), PAIRS):
        query, row = (side[at:at + PAIRS] for side in pairs)
        scores[at:at + PAIRS] = np.einsum("ij,ij->i", queries[query], rows[row])
    return scores


def collect(queries: np.ndarray, rows: np.ndarray, others: np.ndarray, slices: int, k: int,
            cutoff: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row that need a full score, by the scores of single slices.

    Without a cutoff these are the ``k`` best rows of each slice, else the rows with a slice that
    reaches its equal share of the query's cutoff.
    """
    collected = np.zeros(others.shape, bool)
    for part in np.array_split(np.arange(queries.shape[1]), slices):
        partial = _products(queries[:, part], rows[:, part])
        if cutoff is None:
            collected[best_columns(partial.astype(np.float64), k, others)] = True
        else:
            collected |= partial >= np.floor_divide(cutoff, slices)[:, None]
    return np.nonzero(collected & others)


def _search(k: int, slices: int, with_cutoff: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            full = max(pair["q_width"], pair["width"])
            ids, queries = unpack(pair["q_ids"], pair["q_vectors"], pair["q_width"], full)
            found, rows = unpack(pair["ids"], pair["vectors"], pair["width"], full)
            cutoff = np.frombuffer(pair["q_marks"], np.int64) if with_cutoff else None
            row, column = collect(queries, rows, ids[:, None] != found[None, :], slices, k, cutoff)
            scores = full_scores(queries, rows, (row, column))
            order = np.lexsort((column, -scores, row))
            row, column, scores = row[order], column[order], scores[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            yield pa.record_batch({"query_id": ids[row[best]], "vec_id": found[column[best]], "score": scores[best]})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                 slices: int = SLICES) -> DataFrame:
    """Each query's ``k`` rows with the highest integer inner product, ties to the smaller id.

    Both tables hold ``vec_id`` and ``vector`` (an array of whole numbers as doubles).  A query
    never finds its own id.  With fewer than ``k`` other rows it returns all.  A repeated query id
    is asked once, with its greatest vector; a repeated row is found as often as it occurs.  A
    shorter vector counts as filled up with zeros.  Other columns are ignored.
    """
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def phase(asked: DataFrame, with_cutoff: bool) -> DataFrame:
        pairs = blocks(asked, "q_", QUERY_ROWS).crossJoin(blocks(vectors, ""))
        hits = pairs.mapInArrow(_search(k, slices, with_cutoff), HITS)
        return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    stored = new_work_dir(vectors.sparkSession, "exact-search")
    # Fewer than k rows seen: everything has to be collected.
    (phase(queries, False).groupBy(F.col("query_id").alias("vec_id"))
     .agg(F.when(F.count("*") == k, F.min("score")).alias("mark")).write.parquet(stored))
    cutoffs = vectors.sparkSession.read.parquet(stored)
    nothing = F.lit(-2**62)
    asked = queries.select("vec_id", "vector").join(cutoffs, "vec_id", "left")
    return (phase(asked.withColumn("mark", F.coalesce("mark", nothing)), True)
            .select("query_id", "rank", "vec_id", "score"))


def quantised_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Top rows for every 50th embedding, with components turned into whole steps of 1/256."""
    table = read_table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    vectors = table.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * LEVELS).cast("double")).alias("vector"))
    return top_products(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
