"""Draw the documents that look most like a target collection, by importance resampling.

Words and word pairs fall into hashed buckets.  A bucket's gain is the logarithm of how much more
often the target collection uses it than all documents do; a document's weight is the mean gain
of its features.  Random noise from each id, added to the weights, makes taking the best scores
the same as drawing by weight without putting back.  Ranks come from a distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.sample_sort import ranked
from dayledger.llm.text import LOWER, SYMBOL, chunks, letter_classes, tokens, utf8
from dayledger.session import new_work_dir, read_table

BUCKETS = 10_000
SHARE = 25
LEAST_WORDS = 20
SEED = 7


@lru_cache(maxsize=1)
def _byte_steps() -> np.ndarray:
    """How a CRC-32 register changes with each byte that leaves it."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


def _word_classes() -> np.ndarray:
    """Letters, digits and non-ASCII bytes form words; all other bytes part them."""
    kinds = letter_classes()
    kinds[kinds == SYMBOL] = 0
    return kinds


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, register: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each range of bytes, or of what ``register`` has read and then the range."""
    steps, size = _byte_steps(), end - start
    out = np.full(len(start), 0xFFFFFFFF, np.uint32) if register is None else ~register
    going = np.argsort(-size, kind="stable")
    longest_first = size[going]
    for at in range(int(longest_first[0]) if len(going) else 0):
        going = going[:np.searchsorted(-longest_first, -at)]
        before = out[going]
        out[going] = steps[(before ^ data[start[going] + at]) & np.uint32(255)] ^ (before >> np.uint32(8))
    return ~out


def features(data: np.ndarray, edges: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of words, the text of each, and the words of each text."""
    data = LOWER[data]
    start, end, first = tokens(data, edges, _word_classes())
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(first))
    words = checksums(data, start, end)
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = ~words[paired]
    spaced = ~(_byte_steps()[(spaced ^ np.uint32(32)) & np.uint32(255)] ^ (spaced >> np.uint32(8)))
    pairs = checksums(data, start[paired + 1], end[paired + 1], spaced)
    return (np.concatenate([words, pairs]) % np.uint32(buckets)).astype(np.int64), \
        np.concatenate([owner, owner[paired]]), np.diff(first)


def _count(buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in chunks(batches):
            total += np.bincount(features(*utf8(batch.column("text")), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})
    return run


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the words and word pairs of all texts fall into each bucket."""
    counts = (docs.select(F.col("text").cast("string")).mapInArrow(_count(buckets), "bucket bigint, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log ratio of its smoothed shares, rounded down."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log(((t + 1) * (all_source + n)) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gain: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, owner, words = features(*utf8(batch.column("text")), len(gain))
            n = np.bincount(owner, minlength=len(batch))
            # Sums of whole numbers this small are exact in doubles.
            total = np.bincount(owner, gain[found], len(batch)).astype(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": words, "n_features": n,
                                   "weight": total // np.maximum(n, 1)})
    return run


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``share`` per cent of the documents with at least ``least_words`` words are drawn, rounded
    down; ``rank`` counts them from the best score, ties to the smaller id, and is null for all
    others.  A text without words, a null one included, weighs 0.  Repeated rows are drawn one by
    one.  An id that is null comes last among ties.  Other columns of both tables are ignored.
    """
    spark = docs.sparkSession
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    stored = new_work_dir(spark, "resampling")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .mapInArrow(_weigh(gain), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
     .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(stored))
    weighed = spark.read.parquet(stored)
    long = weighed.filter(F.col("n_words") >= least_words)
    drawn = share * long.count() // 100
    order = long.select("row", (-F.col("score")).alias("worst"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"))
    ranks = ranked(order, ["worst", "id", "row"]).filter(F.col("rank") <= drawn).select("row", "rank")
    return weighed.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all documents towards the texts of the benchmarks."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
