import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayledger.operators.keyed_writes import apply_batches
from dayledger.plans.warehouse import Warehouse, refresh_gold_months, rebuild_gold
from dayledger.operators.analytics import gold_monthly_city
from dayledger.spec import DIM_SCHEMA, FACT_SCHEMA
from dayledger.streaming.ingest import (
    publish_batches, restart_after_stop, run_incremental_ingest, stream_paths,
)
from dayledger.streaming.quality_reports import streaming_quality_reports
from dayledger.operators.quality import quality_report
from rows import CITIES, batch, days, observation


def landed(spark):
    """Made-up batches: corrections, a blocked batch, a refused batch and late rows."""
    parts = [
        batch(spark, days("rig", 1, 3), 1),
        batch(spark, days("lis", 1, 3), 2),
        batch(spark, [observation(observed_date="2025-03-01", temperature_2m_max=40.0)], 3),
        batch(spark, [observation(observed_date="2025-03-02", temperature_2m_max=999.9)], 4),
        batch(spark, [observation(city_id="osl"), observation(city_id="osl")], 5),
        batch(spark, [observation(observed_date="2025-02-01", precipitation_sum=None),
                      observation(city_id="lis", observed_date="2025-03-01",
                             temperature_2m_mean=None)], 6),
        batch(spark, [observation(observed_date="2025-03-01", temperature_2m_max=41.0)], 7),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_facts(spark):
    rows = [("rig", dt.date(2025, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 3, 2)),
            ("zzz", dt.date(2026, 6, 1), 2.0, 2.0, 2.0, 2.0, 2.0, dt.datetime(2026, 6, 2))]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def table(df):
    return sorted(tuple(r) for r in df.select(
        "city_id", "observed_date", "temperature_2m_max", "temperature_2m_min",
        "temperature_2m_mean", "precipitation_sum", "windspeed_10m_max").collect())


def expected(spark):
    return table(apply_batches(start_facts(spark), landed(spark), expected=None))


def ingest(spark, root, order, folders_per_trigger=None):
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    wh = Warehouse.create(spark, f"{root}/warehouse", dim, start_facts(spark))
    watched, checkpoint = stream_paths(root)
    all_rows = landed(spark)
    for group in order:
        publish_batches(all_rows.filter(F.col("batch_id").isin(group)), watched, folders=2)
    run_incremental_ingest(wh, watched, checkpoint, expected=None,
                           folders_per_trigger=folders_per_trigger)
    return wh


def test_stream_equals_batch_order_whatever_the_arrival(spark, workdir):
    want = expected(spark)
    got = ingest(spark, workdir + "/a", [[7, 6], [5, 4, 3], [2, 1]], folders_per_trigger=1)
    assert table(got.read_facts()) == want
    assert dict((r["city_id"], r["temperature_2m_max"]) for r in got.read_facts()
                .filter("observed_date = '2025-03-01'").collect())["rig"] == 41.0
    log = got.run_log.read()
    assert log.count() == 7 and log.filter("status = 'failed'").count() == 2


def test_replay_after_restart_adds_nothing(spark, workdir):
    wh = ingest(spark, workdir + "/b", [[1, 2, 3, 4, 5, 6, 7]])
    before = table(wh.read_facts())
    watched, checkpoint = stream_paths(workdir + "/b")
    run_incremental_ingest(wh, watched, checkpoint, expected=None)
    assert table(wh.read_facts()) == before and wh.run_log.read().count() == 7


def test_restart_after_stop_equals_uninterrupted(spark, workdir):
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    for k in (0, 3, 7):
        wh = restart_after_stop(spark, f"{workdir}/r{k}", landed(spark), start_facts(spark),
                                dim, k, expected=None)
        assert table(wh.read_facts()) == expected(spark)
        assert wh.run_log.read().count() == 7


def test_a_failed_micro_batch_is_logged_and_then_loaded(spark, workdir, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("no space left")

    wh = Warehouse.create(spark, f"{workdir}/wh", spark.createDataFrame(CITIES, DIM_SCHEMA), start_facts(spark))
    publish_batches(landed(spark), f"{workdir}/landing")
    with monkeypatch.context() as patch:
        patch.setattr("dayledger.streaming.ingest.apply_landed_batches", fail)
        with pytest.raises(Exception, match="no space left"):
            run_incremental_ingest(wh, f"{workdir}/landing", f"{workdir}/checkpoint", expected=None)
    assert {(r.status, r.message) for r in wh.run_log.read().collect()} == {("failed", "error: no space left")}
    run_incremental_ingest(wh, f"{workdir}/landing", f"{workdir}/checkpoint", expected=None)
    assert table(wh.read_facts()) == expected(spark) and wh.run_log.read().count() == 14


def test_incremental_gold_equals_full_rebuild(spark, workdir):
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    wh = Warehouse.create(spark, workdir + "/g", dim, start_facts(spark))
    rebuild_gold(wh)
    watched, checkpoint = stream_paths(workdir + "/g")
    publish_batches(landed(spark), watched, folders=3)
    run_incremental_ingest(wh, watched, checkpoint, expected=None, refresh_gold=True,
                           folders_per_trigger=1)
    full = gold_monthly_city(wh.read_facts(), wh.read_dim())
    assert sorted(wh.read_gold_monthly().collect()) == sorted(full.collect())
    touched = spark.createDataFrame([("rig", dt.date(2025, 3, 1))], "city_id string, month date")
    refresh_gold_months(wh, touched)
    assert sorted(wh.read_gold_monthly().collect()) == sorted(full.collect())


def test_streamed_reports_equal_batch_reports(spark, workdir):
    rows = landed(spark)
    got = streaming_quality_reports(spark, workdir + "/q", rows, 10, folders_per_trigger=1)
    assert sorted(got.collect()) == sorted(quality_report(rows, 10).collect())


def test_a_batch_in_many_files_is_applied_whole(spark, workdir):
    """Half of a repeated key would pass the gate; the whole batch must be refused."""
    wh = Warehouse.create(spark, f"{workdir}/wh", spark.createDataFrame(CITIES, DIM_SCHEMA), start_facts(spark))
    good = batch(spark, days("lis", 1, 5), 1)
    repeated = batch(spark, days("osl", 1, 5) + [observation("osl", "2025-03-05", 0)], 2)
    assert publish_batches(good.unionByName(repeated), f"{workdir}/landing", folders=1, file_rows=1) == 1
    files = spark.read.parquet(f"{workdir}/landing-rows/*").select(F.input_file_name().alias("f"), "batch_id")
    assert files.distinct().filter("batch_id = 2").count() > 1
    run_incremental_ingest(wh, f"{workdir}/landing", f"{workdir}/checkpoint", expected=None, folders_per_trigger=1)
    assert {(r.batch_id, r.status, r.rows_loaded) for r in wh.run_log.read().collect()} == {
        (1, "succeeded", 5), (2, "failed", 0)}
    assert wh.read_facts().filter("city_id = 'lis'").count() == 5
    assert wh.read_facts().filter("city_id = 'osl'").isEmpty()


def test_streamed_responses_equal_batch_flatten(spark, data_root, workdir):
    import os

    from dayledger.session import read_table
    from dayledger.sources.responses import ingest_failures, payload_flatten
    from dayledger.streaming.responses import streaming_response_landing

    folder = os.path.join(data_root, "odd")
    attempts = read_table(spark, folder, "fetch_attempts")
    cities = read_table(spark, folder, "cities")
    rows, failures = streaming_response_landing(spark, workdir + "/resp", attempts, cities,
                                                files_per_trigger=1)
    assert sorted(rows.collect()) == sorted(payload_flatten(attempts, cities).collect())
    assert sorted(failures.collect()) == sorted(ingest_failures(attempts, cities).collect())


def test_attempts_land_in_more_files_the_more_there_are_and_the_newest_record_counts(spark, workdir, monkeypatch):
    """Made-up responses: each first attempt was recorded twice, the older record with other values."""
    from dayledger.sources.responses import payload_flatten
    from dayledger.spec import WEATHER_MEASURES
    from dayledger.streaming import responses

    def attempt(i, request, hour, value):
        daily = ", ".join(f'"{m}": [{value}]' for m in WEATHER_MEASURES)
        day = dt.date(2025, 3, 1)
        return (i, request, "rig", day, day, 1, dt.datetime(2025, 3, 8, hour), 200, None,
                f'{{"daily": {{"time": ["2025-03-01"], {daily}}}}}')

    rows = [attempt(2 * r, r, 9, 1.0) for r in range(20)] + [attempt(2 * r + 1, r, 7, 2.0) for r in range(20)]
    attempts = spark.createDataFrame(rows, responses.ATTEMPT_SCHEMA)
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    monkeypatch.setattr(responses, "FILE_ATTEMPTS", 4)
    assert responses.publish_attempts(attempts, f"{workdir}/landing") == 10
    landed, failed = responses.streaming_response_landing(spark, workdir, attempts, dim, files_per_trigger=100)
    assert sorted(landed.collect()) == sorted(payload_flatten(attempts, dim).collect())
    assert {r.temperature_2m_max for r in landed.collect()} == {1.0} and failed.isEmpty()


def test_batches_that_fill_one_folder_land_without_a_shuffle(spark, workdir):
    rows = landed(spark).repartition(3)
    assert publish_batches(rows, f"{workdir}/landing") == 1
    stored = spark.read.parquet(f"{workdir}/landing-rows/*/slice=0")
    assert stored.select(F.input_file_name()).distinct().count() == 3
    assert sorted(stored.collect(), key=str) == sorted(rows.collect(), key=str)
