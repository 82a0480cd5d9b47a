"""Jobs without a SQL statement, checked against brute-force versions."""

import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from dayledger import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cardinality_estimates_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = jobs.landed_key_cardinality_job(spark, path).first()
    _, rows = duck(path, "SELECT count(*), count(DISTINCT (city_id, observed_date)), "
                         "count(DISTINCT {'c': city_id}) FROM landed_rows")
    n, keys, cities = rows[0]
    assert got["rows"] == n
    assert abs(got["keys"] - keys) <= 0.05 * keys
    assert abs(got["cities"] - cities) <= 0.05 * cities


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_requests_cover_exactly_the_missing_dates(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    requests = jobs.gap_backfill_requests_job(spark, path)
    covered = requests.select(
        "city_id", F.explode(F.sequence("start_date", "end_date")).alias("missing_date"))
    missing = jobs.missing_dates_job(spark, path)
    assert sorted(covered.collect()) == sorted(missing.collect())
    rows = sorted((r["city_id"], r["start_date"], r["end_date"]) for r in requests.collect())
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert (b[1] - a[2]).days > 1
    for r in requests.collect():
        assert f"&start_date={r['start_date'].isoformat()}&end_date={r['end_date'].isoformat()}&" \
            in r["url"]


def test_distributed_positions_equal_a_single_window(spark):
    from pyspark.sql import Window

    from dayledger.functions.ranking import with_position

    df = spark.range(5000).select(
        F.col("id"), (F.rand(7) * 100).cast("int").alias("v")).repartition(13)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = with_position(df, order).select("id", "position")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())
