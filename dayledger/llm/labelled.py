"""Labelled documents for the classifiers: which may teach, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation and never learnt from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``docs`` joined with ``target`` (0 or 1) for about ``most`` teaching documents a class.

    Documents are drawn by the hash of their id, so the same ones are drawn again.  Rows of
    ``labels`` without an id or a label take no part; of repeated ids the largest label counts.
    The drawn ids, about twice ``most``, go to all tasks, so that no text is shuffled.
    """
    known = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("target"))
             .filter(F.col("target").isin(0, 1) & ~held_out(F.col("labelled_id")))
             .groupBy("labelled_id").agg(F.max("target").cast("int").alias("target")))
    sizes = {r["target"]: r["n"] for r in known.groupBy("target").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("target") == 1, most / max(sizes.get(1, 0), 1)).otherwise(
        most / max(sizes.get(0, 0), 1))
    drawn = F.broadcast(known.filter(draw < share))
    return docs.join(drawn, F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
