"""Exact ranks over all rows by sorting with regular samples.

Every partition sorts its own rows and gives up each n-th of them.  The samples, in order, give
splitters at even distances; rows go to the segment between their splitters, segments are sorted
on their own, and the number of rows in the segments before one turns places into ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.session import new_work_dir

# Each sorted run gives about so many samples for each segment, so no segment gets much more than its share.
SAMPLES = 16
# Rows that a segment should hold at most; more rows make more segments.
SEGMENT_ROWS = 1 << 20


def _keys(columns: list[pa.Array]) -> np.ndarray:
    """Integer columns as one key of bytes that sort as the columns do in turn.

    numpy drops zeros at the end of such keys, so each ends with a one.
    """
    out = np.ones((len(columns[0]), 8 * len(columns) + 1), np.uint8)
    for k, column in enumerate(columns):
        unsigned = column.to_numpy(False).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
        out[:, 8 * k:8 * k + 8] = unsigned.astype(">u8").view(np.uint8).reshape(-1, 8)
    return out.view(f"S{out.shape[1]}").ravel()


def _samples(order: list[str], every: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            at = np.arange(-seen % every, len(batch), every)
            seen += len(batch)
            yield batch.select(order).take(pa.array(at))
    return run


def _segments(order: list[str], splitters: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys([batch.column(c) for c in order])
            yield batch.append_column("segment", pa.array(np.searchsorted(splitters, keys, "right").astype(np.int32)))
    return run


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each segment from 1; segments come one after the other."""
    segment, seen = -1, 0
    for batch in batches:
        segments = batch.column("segment").to_numpy()
        edges = np.flatnonzero(np.diff(segments, prepend=-1, append=-1))
        places = np.empty(len(batch), np.int64)
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            seen = seen if segments[start] == segment else 0
            places[start:end] = np.arange(seen + 1, seen + 1 + end - start)
            segment, seen = segments[start], seen + end - start
        yield batch.append_column("place", pa.array(places))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, counted from 1 in ascending order of the integer columns ``order``.

    The columns of ``order`` hold no nulls and tell all rows apart.  ``rows`` should be stored:
    it is read twice.  Names ``segment``, ``place`` and ``before`` are taken.
    """
    spark = rows.sparkSession
    total = rows.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SEGMENT_ROWS))
    # At most SAMPLES * parts regular samples, and one more for each run, reach the driver.
    sampled = (rows.select(order).sortWithinPartitions(order)
               .mapInArrow(_samples(order, max(1, total // (SAMPLES * parts))), rows.select(order).schema).toArrow())
    keys = np.sort(_keys(sampled.columns))
    splitters = keys[[len(keys) * k // parts for k in range(1, parts)]] if len(keys) else keys
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    stored = new_work_dir(spark, "ranked")
    (rows.mapInArrow(_segments(order, splitters), f"{ddl}, segment int")
     .repartitionById(parts, F.col("segment")).sortWithinPartitions("segment", *order)
     .mapInArrow(_places, f"{ddl}, segment int, place bigint").write.parquet(stored))
    placed = spark.read.parquet(stored)
    sizes = {r["segment"]: r["n"] for r in placed.groupBy("segment").agg(F.max("place").alias("n")).collect()}
    before, offsets = 0, []
    for segment in sorted(sizes):
        offsets.append((segment, before))
        before += sizes[segment]
    # One row for each segment.
    bases = F.broadcast(spark.createDataFrame(offsets, "segment int, before bigint"))
    return (placed.join(bases, "segment").withColumn("rank", F.col("before") + F.col("place"))
            .drop("segment", "place", "before"))
