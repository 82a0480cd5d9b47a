import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from dayledger.operators import analytics
from dayledger.plans.warehouse import (
    Warehouse, export_history, load_batch, rebuild_gold, restore_history_files,
)
from dayledger.sources.store import FactStore
from dayledger.spec import DIM_SCHEMA, FACT_SCHEMA
from rows import CITIES, batch, days, observation


@pytest.fixture()
def wh(spark, workdir):
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    return Warehouse.create(spark, workdir, dim)


def load(wh, records, batch_id=1):
    return load_batch(wh, batch(wh.spark, records, batch_id), batch_id)


def facts_of(wh):
    return {(r["city_id"], r["observed_date"].isoformat()): r for r in wh.read_facts().collect()}


def test_load_returns_row_count(wh):
    assert load(wh, days()).rows == 3
    assert wh.read_facts().count() == 3


def test_loading_twice_equals_once(wh):
    load(wh, days(), 1)
    load(wh, days(), 2)
    assert wh.read_facts().count() == 3


def test_reload_replaces_values(wh):
    load(wh, days(), 1)
    load(wh, [observation(observed_date="2025-03-01", temperature_2m_max=21.5)], 2)
    f = facts_of(wh)
    assert len(f) == 3 and f[("rig", "2025-03-01")]["temperature_2m_max"] == 21.5


def test_reload_with_null_erases_value(wh):
    load(wh, days(), 1)
    load(wh, [observation(observed_date="2025-03-02", precipitation_sum=None)], 2)
    assert facts_of(wh)[("rig", "2025-03-02")]["precipitation_sum"] is None


def test_two_cities_accumulate(wh):
    load(wh, days("rig"), 1)
    load(wh, days("lis"), 2)
    assert wh.read_facts().count() == 6


def test_empty_load_is_zero(wh):
    assert load(wh, []).rows == 0
    assert wh.read_facts().count() == 0


def test_refused_batch_leaves_facts_unchanged(wh):
    load(wh, days(), 1)
    before = sorted(wh.read_facts().drop("loaded_at").collect())
    result = load(wh, [observation(temperature_2m_max=1.0), observation(temperature_2m_max=2.0)], 2)
    assert result.refusal is not None and result.rows == 0
    assert sorted(wh.read_facts().drop("loaded_at").collect()) == before
    assert load(wh, [observation(observed_date="2026-02-30")], 3).refusal is not None


def test_loaded_rows_are_stamped(wh):
    load(wh, days(), 1)
    assert wh.read_facts().filter(F.col("loaded_at").isNull()).count() == 0


def test_latest_date_before_and_after(wh):
    assert analytics.latest_date(wh.read_facts()).first()["latest"] is None
    load(wh, days())
    assert analytics.latest_date(wh.read_facts()).first()["latest"] == dt.date(2025, 3, 3)


def test_missing_dates_in_window(wh):
    rows = [r for i, r in enumerate(days(n=5)) if i in (0, 1, 4)]
    load(wh, rows)
    got = analytics.missing_dates(wh.read_facts(), wh.read_dim(), "2025-03-01", "2025-03-05")
    tun = sorted(r["missing_date"] for r in got.filter("city_id = 'rig'").collect())
    assert tun == [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
    assert got.filter("city_id = 'lis'").count() == 5
    assert analytics.missing_dates(wh.read_facts(), wh.read_dim(), "2025-03-05",
                                   "2025-03-01").count() == 0


def test_gold_rows_of_default_series(wh):
    load(wh, days())
    m = analytics.gold_monthly_city(wh.read_facts(), wh.read_dim()).collect()
    assert [tuple(r) for r in m] == [
        ("rig", "Riga", "LV", dt.date(2025, 3, 1), 3, 2.0, 8.0, -4.0, 11.5, 31.5)]
    s = analytics.gold_city_summary(wh.read_facts(), wh.read_dim()).collect()
    assert [tuple(r) for r in s] == [
        ("rig", "Riga", "LV", 3, dt.date(2025, 3, 1), dt.date(2025, 3, 3), 2.0, 7.5, 11.5)]


def test_rebuild_gold_twice_keeps_one_row(wh):
    load(wh, days())
    rebuild_gold(wh)
    counts = {r["name"]: r["rows"] for r in rebuild_gold(wh).collect()}
    assert counts == {"gold_monthly_city": 1, "gold_city_summary": 1}


def test_all_null_month_sums_to_null_but_counts_days(wh):
    load(wh, [dict(r, precipitation_sum=None) for r in days()])
    m = analytics.gold_monthly_city(wh.read_facts(), wh.read_dim()).first()
    assert m["total_precipitation"] is None and m["days_observed"] == 3


def test_unknown_city_in_export_not_in_gold(wh):
    load(wh, days() + [observation(city_id="zzz")])
    assert analytics.gold_city_summary(wh.read_facts(), wh.read_dim()).count() == 1
    out, n = export_history(wh)
    assert n == 4
    text = "".join(open(p).read() for p in glob.glob(f"{out}/**/*.csv", recursive=True))
    assert "zzz," in text


def _export_files(folder):
    files = {}
    for p in glob.glob(f"{folder}/**/*.csv", recursive=True):
        shard = os.path.basename(os.path.dirname(p))
        files[shard] = open(p, "rb").read()
    return files


def test_export_header_sorted_and_byte_stable(wh):
    load(wh, days("rig") + days("lis", n=2))
    out1, n = export_history(wh)
    out2, _ = export_history(wh)
    assert n == 5
    f1, f2 = _export_files(out1), _export_files(out2)
    assert f1 == f2 and f1
    for content in f1.values():
        lines = content.decode().splitlines()
        assert lines[0].startswith("city_id,observed_date") and "loaded_at" not in lines[0]
        keys = [tuple(line.split(",")[:2]) for line in lines[1:]]
        assert keys == sorted(keys)


def test_export_then_restore_elsewhere_is_identity(spark, wh, workdir):
    load(wh, days("rig") + days("lis", n=2))
    out, _ = export_history(wh)
    other = Warehouse.create(spark, workdir + "-restored", wh.read_dim())
    assert restore_history_files(other, out) == 5
    a = sorted(wh.read_facts().drop("loaded_at").collect())
    b = sorted(other.read_facts().drop("loaded_at").collect())
    assert a == b


def test_restore_twice_keeps_rows(spark, wh, workdir):
    load(wh, days())
    out, _ = export_history(wh)
    other = Warehouse.create(spark, workdir + "-twice", wh.read_dim())
    restore_history_files(other, out)
    restore_history_files(other, out)
    assert other.read_facts().count() == 3


def test_restore_missing_folder_returns_zero(wh, workdir):
    assert restore_history_files(wh, workdir + "/no-such-export") == 0


def test_stopped_write_leaves_table_unchanged_until_recovered(spark, wh):
    from dayledger.operators.keyed_writes import typed_rows
    from dayledger.plans.warehouse import utc_now
    from dayledger.sources.store import STOPPED_AFTER_STAGING

    load(wh, days(), 1)
    before = sorted(wh.read_facts().drop("loaded_at").collect())
    change = typed_rows(batch(spark, [observation(observed_date="2025-03-02",
                                             temperature_2m_max=50.0)], 2))
    with pytest.raises(RuntimeError, match=STOPPED_AFTER_STAGING):
        wh.facts.write_rows(change, utc_now(), fail_after_stage=True)
    assert sorted(wh.read_facts().drop("loaded_at").collect()) == before
    assert wh.recover() == 1
    assert facts_of(wh)[("rig", "2025-03-02")]["temperature_2m_max"] == 50.0
    assert wh.recover() == 0 and wh.read_facts().count() == 3


def test_stopped_write_is_settled_before_the_next_one(spark, wh):
    """The stopped change and the later one must both stand, whoever recovers afterwards."""
    from dayledger.operators.keyed_writes import typed_rows
    from dayledger.plans.warehouse import utc_now

    load(wh, days(n=2), 1)
    stopped = typed_rows(batch(spark, [observation(temperature_2m_max=15.5)], 2))
    with pytest.raises(RuntimeError):
        wh.facts.write_rows(stopped, utc_now(), fail_after_stage=True)
    load(wh, [observation(observed_date="2025-03-02", temperature_2m_max=16.5), *days("osl", n=1)], 3)
    assert wh.recover() == 0
    got = {k: r["temperature_2m_max"] for k, r in facts_of(wh).items()}
    assert got == {("rig", "2025-03-01"): 15.5, ("rig", "2025-03-02"): 16.5, ("osl", "2025-03-01"): 6.5}


def test_landed_batch_wins_over_an_earlier_direct_load(spark, wh):
    from dayledger.plans.warehouse import apply_landed_batches

    load(wh, days(n=1), 20260101120000)
    apply_landed_batches(wh, batch(spark, [observation(temperature_2m_max=9.5)], 7), None)
    assert facts_of(wh)[("rig", "2025-03-01")]["temperature_2m_max"] == 9.5
    load(wh, days(n=1), 3)
    assert facts_of(wh)[("rig", "2025-03-01")]["temperature_2m_max"] == 6.5


def test_full_rebuild_drops_months_without_facts(spark, wh):
    load(wh, days(n=1))
    rebuild_gold(wh)
    wh.facts.replace_all(wh.facts.read().limit(0))
    load(wh, [observation(observed_date="2025-04-02")])
    rebuild_gold(wh)
    assert [r["month"] for r in wh.read_gold_monthly().collect()] == [dt.date(2025, 4, 1)]


def test_renamed_city_shows_its_new_name_in_both_rollups(spark, wh):
    from dayledger.plans.warehouse import change_dimension

    load(wh, days() + days("osl"))
    rebuild_gold(wh)
    feed = spark.createDataFrame(
        [(1, "osl", "Kristiania", "NO", 59.9, 10.8, dt.datetime(2025, 3, 9))],
        "feed_seq bigint, city_id string, city_name string, country string, latitude double, "
        "longitude double, sent_at timestamp")
    change_dimension(wh, feed)
    for rollup in (wh.read_gold_monthly(), wh.gold_summary.read()):
        assert {r["city_id"]: r["city_name"] for r in rollup.collect()} == {"rig": "Riga", "osl": "Kristiania"}


def test_table_versions_replace_without_deleting(spark, workdir):
    from dayledger.sources.store import TableFolder

    table = TableFolder(spark, workdir + "/dim")
    first = table.write_version(spark.createDataFrame(CITIES, DIM_SCHEMA))
    table.write_version(spark.createDataFrame(CITIES[:1], DIM_SCHEMA))
    assert table.read().count() == 1
    assert spark.read.parquet(first).count() == 3


def test_buckets_follow_from_the_fullest_month_and_are_kept(spark, workdir):
    """Twelve made-up cities with one fact a day on two days of March and one of April."""
    rows = [(f"c{c}", date, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 5, 1)) for c in range(12)
            for date in (dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 4, 1))]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    FactStore(spark, f"{workdir}/facts", partition_rows=10).initialise(facts)
    store = FactStore(spark, f"{workdir}/facts", partition_rows=4)
    assert store.buckets == 3
    store.write_rows(facts.filter("city_id = 'c7'").withColumn("precipitation_sum", F.lit(9.0)),
                     dt.datetime(2025, 5, 2))
    assert store.facts().count() == 36 and store.facts().filter("precipitation_sum = 9").count() == 3
    before = sorted(store.facts().collect())
    assert store.fit_buckets() == store.buckets == 6 and store.fit_buckets() == 6
    assert sorted(store.facts().collect()) == before
    store.write_rows(facts.filter("city_id = 'c7'"), dt.datetime(2025, 5, 3))
    assert store.facts().count() == 36 and store.facts().filter("precipitation_sum = 9").isEmpty()


def test_an_empty_fact_table_takes_its_buckets_from_the_first_load(spark, workdir):
    store = FactStore(spark, f"{workdir}/facts", partition_rows=1)
    assert store.buckets is None and store.facts().isEmpty()
    facts = spark.createDataFrame([("rig", dt.date(2025, 3, d), 1.0, 1.0, 1.0, 1.0, 1.0, None) for d in (1, 2)],
                                  FACT_SCHEMA)
    store.write_rows(facts, dt.datetime(2025, 5, 1))
    assert store.buckets == 2 and store.facts().count() == 2


def test_a_write_computes_its_rows_once(spark, wh):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        seen.add(1)
        return value

    facts = spark.createDataFrame([("rig", dt.date(2025, 3, d), 1.0, 1.0, 1.0, 1.0, 1.0, None) for d in (1, 2, 3)],
                                  FACT_SCHEMA)
    dear = facts.withColumn("observed_date", F.date_add("observed_date", counted("precipitation_sum").cast("int")))
    wh.facts.write_rows(dear, dt.datetime(2025, 5, 1))
    assert seen.value == 3 and wh.read_facts().count() == 3


def test_a_change_stopped_between_partitions_is_finished(spark, wh, monkeypatch):
    """Staged folders take their places one by one; none is written a second time."""
    from dayledger.sources import fs

    load(wh, [observation(observed_date=f"2025-0{m}-01") for m in (3, 4)], 1)
    move, moved = fs.move_folder, []

    def stop_at_third(spark, source, target):
        if len(moved) == 2:
            raise OSError("made-up loss of the disk")
        moved.append(target)
        move(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "move_folder", stop_at_third)
        with pytest.raises(OSError, match="made-up"):
            load(wh, [observation(observed_date=f"2025-0{m}-01", precipitation_sum=9.0) for m in (3, 4)], 2)
    assert wh.recover() == 1 and wh.recover() == 0
    assert [r["precipitation_sum"] for r in wh.read_facts().collect()] == [9.0, 9.0]
