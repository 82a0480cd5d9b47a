import numpy as np

from dayledger.llm.exact_search import SLICES, collect, full_scores, top_products
from dayledger.llm.nearest import nearest

SCHEMA = "vec_id bigint, vector array<double>, score string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def best(scores, asked, k=5):
    return {(q, n + 1, int(v)) for q in asked for n, v in enumerate(
        [v for v in np.lexsort((np.arange(len(scores)), -scores[q])) if v != q][:k])}


def test_exact_products_with_ties_and_short_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [list(map(float, rng.integers(-9, 9, 8))) for _ in range(300)] + [[1.0] * 8] * 40 + [[5.0], []]
    vectors = table(spark, rows)
    full = np.array([r + [0.0] * (8 - len(r)) for r in rows])
    found = {(r.query_id, r["rank"], r.vec_id) for r in top_products(vectors, vectors.filter("vec_id % 7 = 0")).collect()}
    assert found == best(full @ full.T, range(0, len(rows), 7))
    assert top_products(vectors.filter("vec_id < 3"), vectors.filter("vec_id = 1")).count() == 2
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_few_rows_need_a_full_score():
    rng = np.random.default_rng(7)
    rows = np.floor(rng.normal(size=(3000, 32)) * 256)
    queries, others = rows[:40], np.arange(40)[:, None] != np.arange(3000)
    first = collect(queries, rows, others, SLICES, k=5)
    scores = np.where(others, queries @ rows.T, -np.inf)
    assert (full_scores(queries, rows, first) == scores[first]).all()
    cutoff = np.array([np.sort(scores[first][first[0] == q])[-5] for q in range(40)]).astype(np.int64)
    needed = np.zeros(others.shape, bool)
    needed[collect(queries, rows, others, SLICES, k=5, cutoff=cutoff)] = True
    assert needed[scores >= cutoff[:, None]].all() and needed.mean() < 0.25


def test_exact_products_of_repeated_rows(spark):
    vectors = table(spark, [[1.0], [2.0], [3.0]])
    found = top_products(vectors.union(vectors), vectors.union(vectors).filter("vec_id = 0"), k=3).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 2, 3), (2, 2, 3), (3, 1, 2)]


def test_nearest_reaches_its_recall(spark):
    rng = np.random.default_rng(2)
    rows = [*rng.normal(size=(1500, 16)).tolist(), *[[1.0] * 16] * 60]
    vectors = table(spark, rows)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    asked = range(0, len(rows), 20)
    found = nearest(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    want = best(np.round(unit @ unit.T, 12), asked)
    same = {(q, v) for q, _, v in want} & {(r.query_id, r.vec_id) for r in found}
    assert len(same) >= 0.9 * len(want)
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 for r in found)
    # Copies tie, so the smallest ids win.
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 1520] == list(range(1500, 1505))
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nearest_finds_enough_for_vectors_far_from_all_others(spark):
    rng = np.random.default_rng(3)
    alone = 4 * np.eye(16)[:6]
    rows = [*(rng.normal(size=(900, 16)) * 0.05 + 1).tolist(), *np.repeat(alone, 3, axis=0).tolist()]
    vectors = table(spark, rows)
    found = nearest(vectors, vectors.filter("vec_id >= 890")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(890, len(rows)), 5)
    few = vectors.filter("vec_id < 2 OR vec_id >= 916")
    assert nearest(few, few).count() == 4 * 3


def test_nearest_with_very_small_and_very_large_vectors(spark):
    rng = np.random.default_rng(4)
    plain = rng.normal(size=(60, 8))
    rows = np.concatenate([plain, 1e-200 * plain[:10], 1e200 * plain[:10]])
    vectors = table(spark, rows.tolist())
    found = nearest(vectors, vectors.filter("vec_id < 10")).collect()
    assert len(found) == 50
    same = {(r.query_id, r.vec_id) for r in found if r["rank"] <= 2}
    assert same == {(k, k + n) for k in range(10) for n in (60, 70)}
    assert all(abs(r.score - 1) < 1e-12 for r in found if r["rank"] <= 2)
