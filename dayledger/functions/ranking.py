"""Dense 1-based positions over a global sort order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the sort is a distributed range sort; each partition counts its rows, the
small per-partition count table yields offsets, and every row's position is its
partition offset plus its rank inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties must be broken)."""
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    # Pin the sorted partitioning so counting and numbering see identical partitions.
    sorted_df = sorted_df.checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = sorted_df.withColumn("_rank", F.row_number().over(within))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so an ordinary window is fine.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("int"))
        .drop("_part", "_rank", "_offset")
    )
