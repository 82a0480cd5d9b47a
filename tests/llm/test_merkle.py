import hashlib
from collections import defaultdict

import pytest
from dayledger.llm import merkle
from pyspark.sql import functions as F


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][k:k + 8])) for k in range(0, len(out[-1]), 8)])
    return out


def brute_force(rows):
    """Rows of (doc_id, tree, leaf, claim) one by one up their own tree and the one above."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3]))
    trees = {name: levels([r[2] for r in groups[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    out = []
    for k, name in enumerate(names):
        for place, (doc, _, leaf, claim) in enumerate(groups[name]):
            siblings = []
            for tree, at in ((trees[name], place), (top, k)):
                for nodes in tree[:-1]:
                    low = at // 8 * 8
                    before, after = nodes[low:at], nodes[at + 1:low + 8]
                    siblings += before + after
                    claim = digest("".join([*before, claim, *after]))
                    at //= 8
            root = top[-1][0]
            out.append((doc, leaf, trees[name][-1][0], root, digest("".join(siblings)), claim, claim == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 8}, {None: 1, "b": 73, "é": 9, "a": 1, "": 2},
                                   {f"t{k}": 1 + k % 3 for k in range(20)}])
def test_equals_brute_force(spark, sizes):
    rows, doc = [], 0
    for name, n in sizes.items():
        for _ in range(n):
            doc += 7
            leaf = digest(str(doc))
            rows.append((doc, name, leaf, digest("changed") if doc % 3 == 0 else leaf))
    rows += rows[:2] + [(None, next(iter(sizes)), digest("x"), digest("x"))]
    leaves = spark.createDataFrame(rows, "doc_id bigint, tree_name string, leaf string, claimed string")
    binary = leaves.select("doc_id", "tree_name", F.unhex("leaf").alias("leaf"), F.unhex("claimed").alias("claimed"), F.lit(1).alias("at"))
    assert sorted(map(tuple, merkle.verify(binary).collect()), key=str) == brute_force(rows)
    assert merkle.verify(binary.limit(0)).count() == 0


def test_encoding_tells_values_apart(spark):
    rows = spark.createDataFrame([("é", None, 12), ("", "-", None), (None, "1:a", 1)], "a string, b string, c int")
    assert [r[0] for r in rows.select(merkle.encoded("a", "b", "c")).collect()] == ["2:é-2:12", "0:1:--", "-3:1:a1:1"]
