"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder holding
the input tables.  What a stage returns is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.llm.mixing import take_mix
from dayledger.llm.near_duplicates import drop_duplicates
from dayledger.llm.packing import default_tokenizer, pack
from dayledger.llm.quality import drop_poor
from dayledger.llm.toxicity import drop_toxic
from dayledger.session import new_work_dir, read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be of poor quality."""
    return drop_poor(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's share of the mix asks for."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences; one row for each piece of a document."""
    return pack(docs, default_tokenizer())


STAGES = [("toxicity", toxicity), ("quality", quality), ("near duplicates", near_duplicates),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the stored last result."""
    stored = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
