"""Blocks of vectors: the shared base of the vector searches.

A search takes a stated set of query vectors against all rows.  Both sides travel as blocks
(one binary matrix and its ids in a row), so a pair of blocks costs one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
QUERY_ROWS = 1024
BLOCK_SCHEMA = "ids binary, vectors binary, marks binary, width int"


def usable(embedding: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors of a list column as rows of doubles, shorter ones filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(False).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    values = column.flatten().to_numpy(False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _blocks(rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids = part.column("vec_id").to_numpy(False).astype(np.int64)
                order = np.argsort(ids, kind="stable")
                vectors = matrix(part.column("vector"))
                marks = part.column("mark").to_numpy(False).astype(np.int64)
                yield pa.record_batch({"ids": pa.array([ids[order].tobytes()], pa.binary()),
                                       "vectors": pa.array([vectors[order].tobytes()], pa.binary()),
                                       "marks": pa.array([marks[order].tobytes()], pa.binary()),
                                       "width": pa.array([vectors.shape[1]], pa.int32())})
    return run


def blocks(vectors: DataFrame, prefix: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack (vec_id, vector) rows into blocks, ids ascending; column names get ``prefix``.

    An optional column ``mark`` (a whole number for each row) is packed along.
    """
    mark = F.col("mark") if "mark" in vectors.columns else F.lit(0)
    packed = vectors.select("vec_id", "vector", mark.cast("bigint").alias("mark")).mapInArrow(
        _blocks(rows), BLOCK_SCHEMA)
    return packed.select(*[F.col(c).alias(prefix + c) for c in packed.columns])


def unpack(ids: bytes, vectors: bytes, width: int, full: int | None = None
           ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, filled up with zeros to ``full`` components."""
    found = np.frombuffer(ids, np.int64)
    rows = np.frombuffer(vectors, np.float64).reshape(len(found), width)
    if full is not None and full > width:
        rows = np.pad(rows, ((0, 0), (0, full - width)))
    return found, rows


def best_columns(scores: np.ndarray, k: int, allowed: np.ndarray | None = None
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores; ties go to the smaller column."""
    allowed = np.isfinite(scores) if allowed is None else allowed & np.isfinite(scores)
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, -np.inf), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]
