import hashlib
from collections import defaultdict

import pytest
from dayledger.llm import exact_duplicates as copies
from pyspark.sql import functions as F
from texts import ODD


def brute_force(rows, smallest=False):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    out = []
    for text, docs in groups.items():
        known = [d for d in docs if d is not None]
        best = (min if smallest else max)(known) if known else None
        stays = docs.index(best)
        out += [(d, best, len(docs), k == stays, hashlib.sha256(text.encode()).hexdigest()) for k, d in enumerate(docs)]
    return sorted(out, key=str)


@pytest.mark.parametrize("smallest", [False, True])
def test_equals_brute_force_with_a_large_group_dealt_out(spark, monkeypatch, smallest):
    monkeypatch.setattr(copies, "LEAST_COPIES", 8)
    same_start = "the same first words in every one of these texts, "
    texts = [*ODD, *ODD, *["many copies"] * 50, *[same_start + str(k % 7) for k in range(30)], "a", "A", "a "]
    rows = [(k + 1, t) for k, t in enumerate(texts)] + [(20, "many copies")] * 3 + [(None, "many copies"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("code", F.lit("clash")).withColumn("part", F.lit(1))
    found = copies.exact_duplicates(docs, smallest=smallest)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, smallest)


def test_normalised_text_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a B")], "doc_id bigint, text string")
    assert {r.group_size for r in copies.exact_duplicates(docs, F.lower("text")).collect()} == {2}
    assert copies.exact_duplicates(docs.limit(0)).count() == 0


def test_texts_are_shuffled_and_sorted_once(spark, monkeypatch, capsys):
    plans = []
    write = type(spark.range(1).write).parquet
    monkeypatch.setattr(type(spark.range(1).write), "parquet", lambda self, path: (self._df.explain(), write(self, path))[1])
    copies.exact_duplicates(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"))
    plans = capsys.readouterr().out
    assert plans.count("rangepartitioning") == 1 and plans.count("Sort [") == 1 and "Python" not in plans and "Arrow" not in plans
