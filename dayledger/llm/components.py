"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links``.

    ``links`` holds pairs of ids, ``a`` and ``b``.  Each step gives every id the smallest label
    among its neighbours and then follows that label to its own, so labels travel in growing
    jumps.  Steps are written to the shared folder and end when no label changes.
    """
    spark = links.sparkSession
    stored = new_work_dir(spark, "components")
    links = links.filter("a <> b")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{stored}/links")
    both = spark.read.parquet(f"{stored}/links")
    (both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
     .write.parquet(f"{stored}/0"))
    labels, step = spark.read.parquet(f"{stored}/0"), 0
    while True:
        step += 1
        near = (both.join(labels.withColumnsRenamed({"id": "b", "component": "near"}), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("label"))
        own = labels.withColumnsRenamed({"id": "label", "component": "beyond"})
        (lower.join(own, "label", "left")
         .select("id", "old", F.least("label", "beyond").alias("component")).write.parquet(f"{stored}/{step}"))
        moved = spark.read.parquet(f"{stored}/{step}")
        labels = moved.select("id", "component")
        if moved.filter("old <> component").isEmpty():
            return labels
