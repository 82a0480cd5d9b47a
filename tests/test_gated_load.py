import datetime as dt
import json
from pathlib import Path

from dayledger.plans.warehouse import Warehouse, gated_load
from dayledger.spec import DIM_SCHEMA, WEATHER_MEASURES
from rows import CITIES

ATTEMPTS = ("attempt_id bigint, request_id bigint, city_id string, window_start date, "
            "window_end date, attempt int, requested_at timestamp, http_status int, "
            "error string, body string")
DAY = dt.date(2025, 3, 1)


def body(tmax):
    """A made-up one-day response body."""
    daily = {"time": ["2025-03-01"], **{m: [10.0] for m in WEATHER_MEASURES}}
    daily["temperature_2m_max"] = [tmax]
    return json.dumps({"daily": daily})


def attempts(spark, tmax_by_city):
    rows = [(i, i, city, DAY, DAY, 1, dt.datetime(2025, 3, 7), 200, None, body(t))
            for i, (city, t) in enumerate(tmax_by_city.items())]
    return spark.createDataFrame(rows, ATTEMPTS)


def test_passing_window_loads_and_logs(spark, workdir):
    wh = Warehouse.create(spark, workdir, spark.createDataFrame(CITIES, DIM_SCHEMA))
    out = gated_load(wh, attempts(spark, {"rig": 20.0, "lis": 21.0, "osl": 22.0}), DAY, DAY,
                     batch_id=1)
    assert out["status"] == "succeeded" and out["rows_loaded"] == 3 and out["message"] == "ok"
    assert wh.read_facts().count() == 3
    assert wh.gold_summary.read().count() == 3
    log = wh.run_log.read().collect()
    assert [(r["status"], r["quality_passed"], r["rows_loaded"]) for r in log] == \
        [("succeeded", True, 3)]
    reports = list(Path(wh.reports).rglob("part-*.txt"))
    assert len(reports) == 1 and json.loads(reports[0].read_text())["passed"] is True
    again = gated_load(wh, attempts(spark, {"rig": 20.0, "lis": 21.0, "osl": 22.0}), DAY, DAY,
                       batch_id=2)
    assert again["status"] == "succeeded" and wh.read_facts().count() == 3


def test_blocked_window_changes_no_facts(spark, workdir):
    wh = Warehouse.create(spark, workdir, spark.createDataFrame(CITIES, DIM_SCHEMA))
    gated_load(wh, attempts(spark, {"rig": 20.0, "lis": 21.0, "osl": 22.0}), DAY, DAY, 1)
    before = sorted(wh.read_facts().drop("loaded_at").collect())
    out = gated_load(wh, attempts(spark, {"rig": 99.9, "lis": 21.0, "osl": 22.0}), DAY, DAY, 2)
    assert out["status"] == "failed" and out["quality_passed"] is False
    assert out["message"] == "blocked by range_temperature_2m_max"
    assert sorted(wh.read_facts().drop("loaded_at").collect()) == before
    assert wh.run_log.read().count() == 2


def test_failed_source_drops_only_its_city(spark, workdir):
    wh = Warehouse.create(spark, workdir, spark.createDataFrame(CITIES, DIM_SCHEMA))
    rows = attempts(spark, {"rig": 20.0, "lis": 21.0}).unionByName(spark.createDataFrame(
        [(9 + k, 9, "osl", DAY, DAY, k, dt.datetime(2025, 3, 7), None, "timed out", None)
         for k in range(1, 5)], ATTEMPTS))
    out = gated_load(wh, rows, DAY, DAY, 1)
    assert out["status"] == "succeeded" and out["rows_loaded"] == 2
    assert out["message"].startswith("Oslo: failed to fetch Oslo for 2025-03-01..2025-03-01")
