import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayledger.llm.mixing import fit_budget, mix, source_targets, take_mix
from texts import ODD, documents, sentence


def test_targets_stop_at_twice_the_size_and_reshare_the_rest():
    targets = source_targets([10, 1000, 1000], [5, 2, 1], 1500)
    assert targets[0] == 20
    assert targets[1] == pytest.approx(1480 * 2 / 3) and targets[2] == pytest.approx(1480 / 3)
    assert source_targets([0, 0], [5, 2], 0) == [0, 0]


def test_budget_is_met_exactly_where_sizes_allow():
    for sizes, counts, budget, best in (([3, 5], [4, 4], 11, 11), ([4, 6], [9, 9], 11, 10), ([7], [2], 5, 0),
                                        ([1, 70_000], [3, 50], 140_002, 140_002)):
        taken = fit_budget(np.array(sizes), np.array(counts), budget)
        assert (taken <= counts).all() and int((taken * sizes).sum()) == best


def test_sources_reach_their_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    docs = documents(spark, [sentence(rng, rng.randint(1, 60)) for _ in range(300)], "big").union(
        documents(spark, [sentence(rng, 7) for _ in range(20)], "copies")).union(documents(spark, ODD, None))
    docs = docs.selectExpr("monotonically_increasing_id() AS doc_id", "text", "source", "1 AS size", "2 AS taken")
    rows = mix(docs).drop("text").collect()
    assert len(rows) == docs.count()
    for source in ("big", "copies", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
        assert own[0].source_size == sum(r["size"] for r in own)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)
    assert sorted(rows, key=str) == sorted(mix(docs).drop("text").collect(), key=str)
    assert mix(docs.limit(0)).count() == 0


def test_taken_documents_keep_all_their_own_columns(spark):
    names = ["extra", "size", "time", "target", "passes", "last_code", "key", "mix", "a.b"]
    docs = documents(spark, ["one two"] * 9 + ["three"] * 3).select("doc_id", "text", "source", *[
        F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    rows = take_mix(docs).collect()
    assert take_mix(docs).columns == docs.columns and 12 < len(rows) <= 24
    assert {tuple(r) for r in rows} == {tuple(r) for r in docs.collect()}
