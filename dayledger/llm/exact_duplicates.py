"""Find documents with exactly the same text by sorting their contents.

Sampled splitters deal the texts out over partitions by their first bytes and their hash, an
external sort puts equal texts side by side, and each text is compared in full with its
neighbour.  A text with very many copies is dealt out over several partitions; what these found
is added up afterwards.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayledger.session import new_work_dir, read_table

# Splitters hold so many characters of a text: enough to order it, few enough to send around.
PREFIX = 32
# One partition takes at most about this share of all rows from one text's copies.  So at most
# as many texts are dealt out over several partitions, and their table can go to all tasks.
LARGEST_SHARE = 1 / 4096
LEAST_COPIES = 256


def exact_duplicates(docs: DataFrame, text: Column | None = None, smallest: bool = False) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Documents are equal if ``text`` is the same byte for byte; pass an expression to compare a
    normalised text instead.  A null text counts as empty.  Of equal documents the one with the
    largest (or ``smallest``) id stays.  Of rows that repeat that id one stays; rows without an
    id stay only where no other row has the text.  Other columns are ignored, no rows give none.
    """
    spark = docs.sparkSession
    content = F.coalesce((F.col("text") if text is None else text).cast("string"), F.lit(""))
    read = docs.select("doc_id", content.alias("content")).withColumn("code", F.xxhash64("content"))

    copies = read.groupBy("code").agg(F.count("*").alias("copies"))
    most = F.greatest(F.lit(LEAST_COPIES), F.lit(read.count() * LARGEST_SHARE))
    large = copies.filter(F.col("copies") > most).select("code", F.ceil(F.col("copies") / most).alias("parts"))
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(0)
    place = [F.substring("content", 1, PREFIX).alias("prefix"), "code", part.alias("part")]
    dealt = (read.join(F.broadcast(large), "code", "left").select("doc_id", "content", "parts", *place)
             .repartitionByRange("prefix", "code", "part"))

    # Both windows keep to the partitions and the order that the first sort has made.
    equal = Window.partitionBy("prefix", "code", "part", "content")
    best_first = F.col("doc_id").asc_nulls_last() if smallest else F.col("doc_id").desc_nulls_last()
    best = F.min if smallest else F.max
    found = (dealt.withColumn("place", F.row_number().over(equal.orderBy(best_first)))
             .withColumn("group_size", F.count("*").over(equal))
             .withColumn("keep_id", best("doc_id").over(equal))
             .select("doc_id", "keep_id", "group_size", F.col("parts").isNotNull().alias("spread"),
                     (F.col("place") == 1).alias("first"), F.sha2("content", 256).alias("text_sha256")))
    stored = new_work_dir(spark, "exact-duplicates")
    found.write.parquet(stored)
    found = spark.read.parquet(stored)

    # At most one row for each of the texts in ``large``.
    totals = (found.filter("spread AND first").groupBy("text_sha256").agg(
        best("keep_id").alias("best_id"), F.sum("group_size").alias("total")))
    whole = found.join(F.broadcast(totals), "text_sha256", "left")
    return whole.select(
        "doc_id", F.coalesce("best_id", "keep_id").alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("doc_id") == F.col("best_id"), F.col("best_id").isNull())).alias("kept"),
        "text_sha256")


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text; the newest, with the largest id, stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
