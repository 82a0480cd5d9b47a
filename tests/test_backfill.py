"""Made-up answers to backfill requests, loaded into a small warehouse."""

import datetime as dt
import json

from dayledger.plans.warehouse import Warehouse, load_backfill
from dayledger.spec import DIM_SCHEMA, FACT_SCHEMA, WEATHER_MEASURES
from rows import CITIES
from test_gated_load import ATTEMPTS, DAY


def answer(request, city, asked, dates, value, http_status=200):
    daily = {"time": dates, **{m: [value] * len(dates) for m in WEATHER_MEASURES}}
    return (request, request, city, DAY, DAY, 1, dt.datetime(2025, 4, asked), http_status, None,
            json.dumps({"daily": daily}))


def test_each_request_is_judged_alone_and_the_newest_answer_wins(spark, workdir):
    stored = [("rig", dt.date(2025, 3, 1), *[1.0] * 5, dt.datetime(2025, 3, 9)),
              ("osl", dt.date(2025, 3, 1), *[1.0] * 5, dt.datetime(2025, 3, 9))]
    wh = Warehouse.create(spark, workdir, spark.createDataFrame(CITIES, DIM_SCHEMA),
                          spark.createDataFrame(stored, FACT_SCHEMA))
    attempts = spark.createDataFrame([
        answer(1, "rig", 9, ["2025-03-01", "2025-03-02"], 9.0),
        answer(2, "rig", 8, ["2025-03-02", "2025-03-03"], 8.0),      # older than request 1
        answer(3, "rig", 9, ["2025-03-02"], None),                    # as old as 1: greater id wins
        answer(4, "osl", 9, ["2025-03-01"], 999.0),                   # out of range
        answer(5, "osl", 9, ["2025-03-01", "2025-03-01"], 5.0),      # the same day twice
        answer(6, "osl", 9, ["2025-02-30"], 5.0),                     # no such day
        answer(7, "osl", 9, [], 5.0),
        answer(8, "osl", 9, ["2025-03-01"], 5.0, http_status=503),
    ], ATTEMPTS)
    for _ in range(2):
        refused = {r.request_id: r.reason for r in load_backfill(wh, attempts).collect()}
        assert sorted(refused) == [4, 5, 6, 7, 8]
        assert refused[7] == "no rows" and refused[4].startswith("blocked by range_")
        facts = {(r.city_id, r.observed_date.day): r.windspeed_10m_max
                 for r in wh.read_facts().collect()}
        assert facts == {("rig", 1): 9.0, ("rig", 2): None, ("rig", 3): 8.0, ("osl", 1): 1.0}
    assert wh.gold_summary.read().filter("city_id = 'rig'").first().days_observed == 3
