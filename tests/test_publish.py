"""A day's load, dimension changes and what is published from the facts after them."""

import datetime as dt
import json
from pathlib import Path

import pytest
from dayledger.plans import warehouse
from dayledger.plans.warehouse import Warehouse, change_dimension, export_history, rebuild_gold
from dayledger.spec import DIM_SCHEMA
from rows import ARRIVED, CITIES, batch, days, observation

DAY = ARRIVED.date()
FEED = ("feed_seq bigint, city_id string, city_name string, country string, "
        "latitude double, longitude double, sent_at timestamp")


@pytest.fixture()
def wh(spark, workdir):
    """A warehouse with two cities over two years, both rollups and an export in small shards."""
    wh = Warehouse.create(spark, workdir, spark.createDataFrame(CITIES, DIM_SCHEMA))
    first = [*days("rig"), *days("lis"), observation("rig", "2024-02-01"), observation("lis", "2024-02-01")]
    warehouse.apply_landed_batches(wh, batch(spark, first, 1), None)
    rebuild_gold(wh)
    export_history(wh)
    return wh


def gold(wh):
    return sorted(wh.read_gold_monthly().collect()), sorted(wh.gold_summary.read().collect())


@pytest.mark.parametrize("step", ["dim.write_version", "gold_monthly.replace_partitions", "gold_summary.write_version"])
def test_renamed_city_after_a_stop_at_any_step(spark, wh, monkeypatch, step):
    def stop(*args):
        raise RuntimeError("stopped on purpose")

    feed = spark.createDataFrame([(1, "rig", "Rīga", "LV", 56.9, 24.1, ARRIVED)], FEED)
    table, method = step.split(".")
    with monkeypatch.context() as patch:
        patch.setattr(getattr(wh, table), method, stop)
        with pytest.raises(RuntimeError, match="on purpose"):
            change_dimension(wh, feed)
    again = Warehouse(spark, wh.root)
    change_dimension(again, feed)
    for rollup in (again.read_gold_monthly(), again.gold_summary.read()):
        assert {r.city_name for r in rollup.filter("city_id = 'rig'").collect()} == {"Rīga"}
