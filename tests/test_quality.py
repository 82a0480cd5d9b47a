import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.operators import quality
from dayledger.operators.keyed_writes import constraint_violations
from dayledger.operators.quality import (
    failing_rows_detail, quality_report, quality_report_json, quality_verdict,
)
from rows import batch, observation


def report(spark, records, expected=None):
    df = batch(spark, records)
    ids = spark.createDataFrame([(1,)], "batch_id bigint")
    return {r["name"]: r for r in quality_report(df, expected, batches=ids).collect()}


def verdict(spark, records, expected=None):
    df = batch(spark, records)
    ids = spark.createDataFrame([(1,)], "batch_id bigint")
    return quality_verdict(df, expected, batches=ids).first()


def test_surplus_rows_of_a_key_are_counted_batch_by_batch(spark):
    """Made-up batches of (city, day of March), all judged at once, and their surplus rows."""
    cases = {
        11: ([("rig", 1), ("rig", 2), ("lis", 2)], 0),
        12: ([("rig", 2), ("osl", 5)], 0),  # a key of batch 11 again
        13: ([("lis", 4), ("rig", 4), ("lis", 4), ("rig", 4), ("lis", 4)], 3),
        14: ([("osl", 3), ("OSL", 3), ("osl ", 3)], 0),
    }
    landed = reduce(DataFrame.unionByName, [
        batch(spark, [observation(city, f"2025-03-{day:02d}") for city, day in keys], number)
        for number, (keys, _) in cases.items()])
    found = quality_report(landed, None).filter("name = 'unique_city_date'").collect()
    assert {r.batch_id: r.failing_rows for r in found} == {n: surplus for n, (_, surplus) in cases.items()}
    assert {r.batch_id: r.message for r in quality_verdict(landed, None).collect()} == {
        11: "ok", 12: "ok", 13: "blocked by unique_city_date", 14: "ok"}


def test_empty_batch_blocks_with_only_not_empty(spark):
    r = report(spark, [], expected=10)
    assert list(r) == ["not_empty"]
    assert r["not_empty"]["blocking"] and not r["not_empty"]["passed"]
    assert r["not_empty"]["detail"] == "0 rows received"
    assert verdict(spark, [], 10)["message"] == "blocked by not_empty"


def test_three_copies_count_two(spark):
    r = report(spark, [observation()] * 3)
    assert r["unique_city_date"]["failing_rows"] == 2
    assert r["unique_city_date"]["detail"] == "2 duplicate (city_id, observed_date) pairs"


def test_raw_date_spelling_and_null_key_count_as_values(spark):
    rows = [observation(observed_date="2025-3-1"), observation(), observation(city_id=None),
            observation(city_id=None)]
    assert report(spark, rows)["unique_city_date"]["failing_rows"] == 1


def test_values_just_outside_their_bounds_fail(spark):
    rows = [observation(temperature_2m_max=60.5), observation("lis", temperature_2m_max=-60.25),
            observation("osl", precipitation_sum=-0.25)]
    r = report(spark, rows)
    assert r["range_temperature_2m_max"]["failing_rows"] == 2
    assert r["range_temperature_2m_max"]["detail"] == "expected -60.0 to 60.0; 2 rows outside"
    assert r["range_precipitation_sum"]["failing_rows"] == 1 and r["range_windspeed_10m_max"]["passed"]


def test_bounds_belong_to_the_range_nan_does_not_and_null_is_skipped(spark):
    values = [60.0, -60.0, None, float("nan")]
    rows = [observation(observed_date=f"2025-03-{k + 1:02d}", temperature_2m_max=v) for k, v in enumerate(values)]
    assert report(spark, rows)["range_temperature_2m_max"]["failing_rows"] == 1


def test_only_a_maximum_below_the_minimum_is_inverted(spark):
    pairs = [(4.0, 4.5), (4.5, 4.5), (5.0, float("nan")), (None, 3.0)]
    rows = [observation(observed_date=f"2025-03-{k + 1:02d}", temperature_2m_max=high, temperature_2m_min=low)
            for k, (high, low) in enumerate(pairs)]
    assert report(spark, rows)["max_not_below_min"]["failing_rows"] == 1


def test_missing_values_warn_but_do_not_block(spark):
    rows = [observation(f"c{k}", **({"windspeed_10m_max": None} if k % 3 else {})) for k in range(12)]
    v = verdict(spark, rows, 12)
    assert v["passed"] and v["warnings"] == "nulls_windspeed_10m_max"


def test_null_ratio_boundary_and_percent_text(spark):
    ten = [observation(city_id=f"c{i}") for i in range(10)]
    one = [dict(r, temperature_2m_mean=None) if i == 0 else r for i, r in enumerate(ten)]
    two = [dict(r, temperature_2m_mean=None) if i < 2 else r for i, r in enumerate(ten)]
    r1 = report(spark, one)["nulls_temperature_2m_mean"]
    assert r1["passed"] and r1["failing_rows"] == 1 and r1["detail"].startswith("1 nulls (10.0%)")
    assert not report(spark, two)["nulls_temperature_2m_mean"]["passed"]
    sixteen = [observation(city_id=f"c{i}") for i in range(16)]
    sixteen[0] = dict(sixteen[0], windspeed_10m_max=None)
    assert report(spark, sixteen)["nulls_windspeed_10m_max"]["detail"] == \
        "1 nulls (6.2%), tolerance 10%"


def test_nan_is_not_null(spark):
    r = report(spark, [observation(precipitation_sum=float("nan"))])
    assert r["nulls_precipitation_sum"]["failing_rows"] == 0


def test_completeness(spark):
    r = report(spark, [observation()], expected=10)["completeness_cities"]
    assert not r["passed"] and not r["blocking"] and r["failing_rows"] == 9
    assert r["detail"] == "1 of 10 cities present"
    eleven = [observation(city_id=f"c{i}") for i in range(11)]
    r = report(spark, eleven, expected=10)["completeness_cities"]
    assert not r["passed"] and r["failing_rows"] == 0


def test_without_expected_count_there_are_thirteen_checks(spark):
    assert len(report(spark, [observation()])) == 13
    assert len(report(spark, [observation()], expected=10)) == 14


def test_report_json_keeps_every_field(spark):
    doc = quality_report_json(batch(spark, [observation()]), "2026-11-28T15:25:45+00:00", 1).first()
    parsed = json.loads(doc["report"])
    assert parsed["passed"] is True and parsed["row_count"] == 1
    assert parsed["checked_at"] == "2026-11-28T15:25:45+00:00"
    assert set(parsed["results"][0]) == {"name", "passed", "blocking", "detail", "failing_rows"}
    assert [r["name"] for r in parsed["results"]][:2] == ["not_empty", "unique_city_date"]


def test_ten_clean_cities_report_in_order(spark):
    rows = [observation(city_id=f"c{i}") for i in range(10)]
    names = [r["name"] for r in quality_report(batch(spark, rows), 10)
             .orderBy("position").collect()]
    assert names == [
        "not_empty", "unique_city_date", "range_temperature_2m_max", "range_temperature_2m_min",
        "range_temperature_2m_mean", "range_precipitation_sum", "range_windspeed_10m_max",
        "nulls_temperature_2m_max", "nulls_temperature_2m_min", "nulls_temperature_2m_mean",
        "nulls_precipitation_sum", "nulls_windspeed_10m_max", "max_not_below_min",
        "completeness_cities"]


def test_failing_rows_detail_lists_every_copy_and_rule(spark):
    rows = [observation(), observation(), observation(city_id="lis", temperature_2m_max=88.0,
                                       temperature_2m_min=90.5), observation(city_id="osl")]
    got = failing_rows_detail(batch(spark, rows)).orderBy("city_id").collect()
    assert [r["city_id"] for r in got] == ["lis", "rig", "rig"]
    assert got[0]["reasons"] == ["range_temperature_2m_max", "range_temperature_2m_min",
                                 "max_not_below_min"]
    assert got[1]["reasons"] == ["duplicate"]


def test_report_is_independent_of_partitioning(spark):
    rows = [observation(city_id=f"c{i % 4}", observed_date=f"2025-03-{i % 7 + 1:02d}",
                   temperature_2m_max=float(i * 7 % 90)) for i in range(60)]
    df = batch(spark, rows)
    a = sorted(quality_report(df.repartition(1), 10).collect())
    b = sorted(quality_report(df.repartition(7, F.rand(3)), 10).collect())
    assert a == b


def test_rows_are_dealt_out_before_keys_are_counted(spark):
    # Counting nearly unique keys first would hold all rows of a large file in one task's memory.
    from dayledger.operators.quality import batch_counts
    from dayledger.spec import LANDED_SCHEMA

    plan = batch_counts(spark.createDataFrame([], LANDED_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 3 and "RepartitionByExpression" in plan.split("Aggregate")[-1]


def test_tasks_that_group_by_key_follow_from_the_rows(spark, monkeypatch):
    """A task's memory stays the same however large the table: more rows go to more tasks."""
    monkeypatch.setattr(quality, "TASK_ROWS", 10)
    rows = spark.range(1000).select(F.col("id").alias("batch_id"))
    assert quality.task_count(rows) == 100
    monkeypatch.setattr(quality, "TASK_ROWS", 1_000_000)
    assert quality.task_count(rows) == spark.sparkContext.defaultParallelism


def test_violations_are_grouped_in_tasks_that_follow_from_the_rows(spark, monkeypatch):
    """The same broken keys come out of many small tasks."""
    monkeypatch.setattr(quality, "TASK_ROWS", 1)
    records = [observation("osl"), observation("osl"), observation(None), observation(observed_date="2025-02-30")]
    filler = [observation(f"c{i}") for i in range(60)]
    found = constraint_violations(batch(spark, records + filler))
    assert found.rdd.getNumPartitions() == 64
    assert sorted((r.reason, r.rows) for r in found.collect()) == [
        ("invalid_date", 1), ("null_key", 1), ("repeated_key", 2)]


def test_verdicts_come_from_compiled_conditions(spark):
    """Functions over an array of results are interpreted for every batch, which is slow for many."""
    landed = batch(spark, [observation(), observation("lis")])
    plan = quality_verdict(landed)._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan
