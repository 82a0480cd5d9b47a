"""Mix document sources to target weights by fitting a word budget for each source.

Every source gets a target number of words.  Whole passes over the source fill most of it.
The rest is a subset-sum problem over the source's histogram of exact document sizes: a
proportional share of every size comes first, then a bounded-knapsack program over the
sizes that are left closes the gap to the target, exactly wherever the sizes allow it.
Which documents of a size are taken is decided by a seeded hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dayledger.session import new_work_dir, read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
# Gap, in words, that the exact program closes after the proportional shares.
KNAPSACK_WORDS = 1 << 16
# Documents of one size are counted by this many leading bits of their hash before any are ranked.
SLOT_BITS = 10


def document_size(text):
    """Number of words between white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: Sequence[int], weights: Sequence[float], budget: float,
                   most: float = MOST_REPEATS) -> list[float]:
    """Share ``budget`` by weight; no source gets over ``most`` times its size.

    What a full source leaves goes to the others, again by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = [k for k, size in enumerate(sizes) if size > 0]
    while open_:
        total = math.fsum(weights[k] for k in open_)
        full = [k for k in open_ if budget * weights[k] / total > most * sizes[k]]
        if not full:
            for k in open_:
                targets[k] = budget * weights[k] / total
            break
        for k in full:
            targets[k] = float(most * sizes[k])
        budget -= math.fsum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come near ``budget``.

    ``sizes`` are distinct and positive.  The sum never exceeds the budget.
    """
    order = np.argsort(-sizes, kind="stable")
    sizes, counts = sizes[order].astype(np.int64), counts[order].astype(np.int64)
    words = int((sizes * counts).sum())
    budget = min(budget, words)
    taken = np.array([n * max(0, budget - KNAPSACK_WORDS) // max(words, 1) for n in counts.tolist()], np.int64)
    gap = budget - int((taken * sizes).sum())
    # Rounding down each share can leave more than the exact program should cover.
    room = KNAPSACK_WORDS + int(sizes.max(initial=0))
    for k, size in enumerate(sizes.tolist()):
        more = min(int(counts[k] - taken[k]), max(0, gap - room) // size)
        taken[k] += more
        gap -= more * size
    taken += _knapsack(sizes, counts - taken, gap)
    out = np.zeros(len(sizes), np.int64)
    out[order] = taken
    return out


def _knapsack(sizes: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """Bounded subset sum: the multiset of sizes with the largest sum up to ``gap``."""
    taken = np.zeros(len(sizes), np.int64)
    if gap <= 0:
        return taken
    # by[s]: the size that first reached the sum s; copies[s]: how often it occurs in s.
    by = np.full(gap + 1, -1, np.int64)
    copies = np.zeros(gap + 1, np.int64)
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    for k in np.flatnonzero((counts > 0) & (sizes <= gap)):
        if reached[gap]:
            break
        size, old = int(sizes[k]), reached.copy()
        step = old
        for used in range(1, min(int(counts[k]), gap // size) + 1):
            moved = np.zeros(gap + 1, bool)
            moved[size:] = step[:-size]
            moved &= ~reached
            if not moved.any():
                break
            by[moved], copies[moved] = k, used
            reached |= moved
            step = moved
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, n = by[at], copies[at]
        taken[k] += n
        at -= int(n * sizes[k])
    return taken


def _fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and extra documents for each size of one source."""
    target, words = float(pdf["target"].iloc[0]), int(pdf["source_size"].iloc[0])
    passes = min(int(target // words), MOST_REPEATS) if words else 0
    rest = int(round(target - passes * words))
    extra = np.zeros(len(pdf), np.int64)
    if rest > 0 and passes < MOST_REPEATS:
        real = (pdf["size"] > 0).to_numpy()
        extra[real] = fit_budget(pdf["size"].to_numpy()[real], pdf["n"].to_numpy()[real], rest)
    return pdf[["key", "size", "source_size", "target"]].assign(passes=passes, extra=extra)


def _taken_by_hash(sized: DataFrame, fitted: DataFrame) -> DataFrame:
    """For each source and size, the largest hash among the documents taken once more.

    Hashes are first counted in slots by their leading bits, so that only the documents of the
    slot in which the count is reached need ranking, however many documents share a size.
    """
    keys = ["key", "size"]
    slots = sized.groupBy(*keys, "slot").agg(F.count("*").alias("m"))
    up_to = F.sum("m").over(Window.partitionBy(*keys).orderBy("slot"))
    last = (slots.withColumn("before", up_to - F.col("m"))
            .join(fitted.select(*keys, "extra").filter("extra > 0"), keys)
            .filter("before < extra AND extra <= before + m")
            .select(*keys, "slot", (F.col("extra") - F.col("before")).alias("left")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("code"))
    return (sized.join(last, [*keys, "slot"]).withColumn("rank", rank)
            .filter("rank = left").select(*keys, F.col("code").alias("last_code")))


def _own_columns(docs: DataFrame) -> list[Column]:
    """All columns by name, whatever characters the names hold."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]


def _with_rule(docs: DataFrame, weights: Sequence[float], share: float, seed: int) -> tuple[DataFrame, str]:
    """The documents with one more column, and its name: a struct of all that the mix has to say."""
    spark = docs.sparkSession
    stored = new_work_dir(spark, "mixing")
    own, rule = "mix", "mix_rule"
    while {own, rule} & {c.lower() for c in docs.columns}:
        own, rule = own + "_", rule + "_"
    key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    code = F.xxhash64(F.lit(seed), "doc_id")
    slot = F.shiftrightunsigned(code, 64 - SLOT_BITS)
    docs.select(key.alias("key"), document_size(F.col("text")).alias("size"), code.alias("code"),
                slot.alias("slot")).write.parquet(f"{stored}/sizes")
    sized = spark.read.parquet(f"{stored}/sizes")
    histogram = sized.groupBy("key", "size").agg(F.count("*").alias("n"))
    # "" is the null source and goes last.
    sources = sorted(((r["key"], int(r["words"])) for r in histogram.groupBy("key").agg(
        F.sum(F.col("size") * F.col("n")).alias("words")).collect()), key=lambda x: (not x[0], x[0]))
    words = [n for _, n in sources]
    targets = source_targets(words, [weights[k % len(weights)] for k in range(len(words))],
                             share * sum(words))
    plan = spark.createDataFrame(
        [(name, n, target) for (name, n), target in zip(sources, targets, strict=True)],
        "key string, source_size bigint, target double")
    (histogram.join(plan, "key").groupBy("key").applyInPandas(
        _fit, "key string, size bigint, source_size bigint, target double, passes int, extra bigint")
     .write.parquet(f"{stored}/fitted"))
    fitted = spark.read.parquet(f"{stored}/fitted")
    _taken_by_hash(sized, fitted).write.parquet(f"{stored}/taken")
    rules = fitted.join(spark.read.parquet(f"{stored}/taken"), ["key", "size"], "left").select(F.struct("*").alias(rule))
    # Sized before the join, so that texts only travel if the result needs them.
    joined = (docs.withColumn(own, F.struct(key.alias("key"), document_size(F.col("text")).alias("size"), code.alias("code")))
              .join(rules, (F.col(own)["key"] == F.col(rule)["key"]) & (F.col(own)["size"] == F.col(rule)["size"])))
    once_more = F.shiftrightunsigned(F.col(own)["code"], 1) <= F.shiftrightunsigned(F.col(rule)["last_code"], 1)
    repeats = F.when(F.col(rule)["size"] == 0, 1).otherwise(
        F.col(rule)["passes"] + F.when(once_more, 1).otherwise(0))
    return joined.withColumn(own, F.col(rule).withField("repeats", repeats)).drop(rule), own


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``repeats`` and ``taken`` to the documents.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times
    all words.  ``repeats`` is how often the mix holds a document (0 to 2) and ``taken`` its
    words there.  A document without words (or with a null text) is kept once and takes 0.
    Rows that share an id and a size are taken together.  Existing columns of the added names
    are replaced; an empty table stays empty.  One row for each source passes through the driver.
    """
    docs = docs.drop("size", "source_size", "target", "repeats", "taken")
    joined, own = _with_rule(docs, weights, share, seed)
    return joined.select(*_own_columns(docs), *[F.col(own)[c].alias(c) for c in (
        "size", "source_size", "target", "repeats")], (F.col(own)["repeats"] * F.col(own)["size"]).alias("taken"))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """The documents as often as the mix holds them, with their own columns only."""
    joined, own = _with_rule(docs, weights, share, seed)
    times = F.explode(F.array_repeat(F.lit(1), F.col(own)["repeats"].cast("int"))).alias(own)
    return joined.select(*_own_columns(docs), times).drop(own)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
