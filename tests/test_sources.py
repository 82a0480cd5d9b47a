import datetime as dt
import json

from pyspark.sql import functions as F

import pytest
from dayledger.functions.numbers import shortest_float_text
from dayledger.operators.keyed_writes import city_feed_rejects, constraint_violations, dim_upsert
from dayledger.sources.requests import request_plan
from dayledger.sources.responses import (
    fetch_responses, ingest_failures, payload_check, payload_flatten,
)
from dayledger.spec import DIM_SCHEMA, WEATHER_MEASURES
from rows import CITIES, batch, observation

ATTEMPTS = ("attempt_id bigint, request_id bigint, city_id string, window_start date, "
            "window_end date, attempt int, requested_at timestamp, http_status int, "
            "error string, body string")
DAY = dt.date(2025, 3, 1)
T0 = dt.datetime(2025, 3, 7)


def body(daily=None, **extra):
    """A made-up response body with parallel daily arrays."""
    if daily is None:
        daily = {"time": ["2025-03-01", "2025-03-02"],
                 **{m: [34.0, 35.0] for m in WEATHER_MEASURES}}
        daily["precipitation_sum"] = [0.0, None]
    return json.dumps({"latitude": 1.0, "daily": daily, **extra})


def attempts(spark, rows):
    """rows: (request_id, city_id, attempt, http_status, error, body)."""
    data = [(i, r[0], r[1], DAY, DAY, r[2], T0, r[3], r[4], r[5]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ATTEMPTS)


def dim(spark):
    return spark.createDataFrame(CITIES, DIM_SCHEMA)


def test_good_payload_flattens_with_nulls_kept(spark):
    a = attempts(spark, [(1, "rig", 1, 200, None, body())])
    rows = payload_flatten(a, dim(spark)).orderBy("pos").collect()
    assert len(rows) == 2 and len(rows[0]) == 13
    assert rows[0]["city_name"] == "Riga" and rows[1]["precipitation_sum"] is None
    assert rows[1]["observed_date"] == "2025-03-02"


def test_empty_arrays_give_no_rows_and_no_error(spark):
    daily = {"time": [], **{m: [] for m in WEATHER_MEASURES}}
    a = attempts(spark, [(1, "rig", 1, 200, None, body(daily))])
    assert payload_flatten(a, dim(spark)).count() == 0
    assert payload_check(a, dim(spark)).first()["error"] is None


def test_missing_or_null_or_mistyped_measure(spark):
    base = {"time": ["2025-03-01"], **{m: [1.0] for m in WEATHER_MEASURES}}
    absent = {k: v for k, v in base.items() if k != "temperature_2m_mean"}
    null = dict(base, temperature_2m_min=None)
    mistyped = dict(base, windspeed_10m_max=["fast"])
    a = attempts(spark, [(1, "rig", 1, 200, None, body(absent)),
                         (2, "rig", 1, 200, None, body(null)),
                         (3, "rig", 1, 200, None, body(mistyped))])
    got = {r["request_id"]: r["error"] for r in payload_check(a, dim(spark)).collect()}
    assert got[1] == "missing variable temperature_2m_mean for Riga"
    assert got[2] == "missing variable temperature_2m_min for Riga"
    assert got[3] == "missing variable windspeed_10m_max for Riga"
    assert payload_flatten(a, dim(spark)).count() == 0


def test_length_mismatch_names_first_bad_measure(spark):
    daily = {"time": ["2025-03-01", "2025-03-02"], **{m: [1.0, 2.0] for m in WEATHER_MEASURES}}
    daily["temperature_2m_min"] = [1.0]
    daily["windspeed_10m_max"] = None
    a = attempts(spark, [(1, "lis", 1, 200, None, body(daily))])
    err = payload_check(a, dim(spark)).first()["error"]
    assert err == "length mismatch for temperature_2m_min in Lisbon: 1 values against 2 dates"


def test_absent_time_counts_as_empty(spark):
    daily = {m: [] for m in WEATHER_MEASURES}
    a = attempts(spark, [(1, "rig", 1, 200, None, body(daily))])
    r = payload_check(a, dim(spark)).first()
    assert r["n_days"] == 0 and r["error"] is None


def test_retry_rule(spark):
    a = attempts(spark, [
        (1, "rig", 1, None, "timed out", None), (1, "rig", 2, None, "timed out", None),
        (1, "rig", 3, 200, None, body()),
        (2, "lis", 1, 200, None, "{truncated"), (2, "lis", 2, 200, None, '{"x": 1}'),
        (2, "lis", 3, 503, "HTTP Error 503", None), (2, "lis", 4, 200, None, "<html>"),
        (3, "osl", 1, 200, None, body()), (3, "osl", 2, 200, None, body(extra=1)),
    ])
    got = {r["request_id"]: r for r in fetch_responses(a, dim(spark)).collect()}
    assert got[1]["attempts"] == 3 and got[1]["error"] is None and got[1]["body"] == body()
    assert got[2]["attempts"] == 4 and got[2]["body"] is None
    assert got[2]["error"] == ("failed to fetch Lisbon for 2025-03-01..2025-03-01 after 4 "
                               "attempts: unusable body")
    assert got[3]["attempts"] == 1 and got[3]["body"] == body()


def test_one_failing_source_keeps_the_others(spark):
    a = attempts(spark, [(1, "rig", 1, 200, None, body())] +
                 [(2, "lis", i, None, "timed out", None) for i in range(1, 5)])
    assert payload_flatten(a, dim(spark)).count() == 2
    failures = ingest_failures(a, dim(spark)).collect()
    assert len(failures) == 1 and failures[0]["failure"].startswith("Lisbon: failed to fetch")


def test_request_plan_window_and_url(spark):
    plan = request_plan(dim(spark), dt.date(2026, 11, 28), endpoint="https://example.org/a")
    r = plan.filter("city_id = 'rig'").first()
    assert r["start_date"] == r["end_date"] == dt.date(2026, 11, 22)
    assert r["url"] == (
        "https://example.org/a?latitude=56.9496&longitude=24.1052&start_date=2026-11-22"
        "&end_date=2026-11-22&daily=temperature_2m_max%2Ctemperature_2m_min%2C"
        "temperature_2m_mean%2Cprecipitation_sum%2Cwindspeed_10m_max&timezone=UTC")
    three = request_plan(dim(spark), dt.date(2026, 11, 28), days=3).first()
    assert three["start_date"] == dt.date(2026, 11, 20)
    with pytest.raises(ValueError, match="end 2026-11-22 precedes start 2026-12-01"):
        request_plan(dim(spark), dt.date(2026, 11, 28), start=dt.date(2026, 12, 1))


def test_shortest_float_text_matches_python(spark):
    values = [45.3897, -4.517, 0.0004, -0.00012, 1e-05, 0.001, 100.0, 1e7, 12345678.9,
              1e16, 1.5e-7, 0.0, -0.0, 0.1 + 0.2, 123.456]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_constraint_violations(spark):
    rows = [observation(city_id=None), observation(observed_date=" 2025-03-01"), observation(), observation(),
            observation(city_id="lis")]
    got = {(r["city_id"], r["reason"]): r["rows"] for r in
           constraint_violations(batch(spark, rows)).collect()}
    assert got == {(None, "null_key"): 1, ("rig", "invalid_date"): 1, ("rig", "repeated_key"): 2}


def test_dim_upsert_latest_feed_wins_and_never_deletes(spark):
    feed = spark.createDataFrame([
        (1, "rig", "Riga A", "LV", 1.0, 2.0, T0), (2, "rig", "Riga B", "LV", 1.0, 2.0, T0),
        (3, "new", "New", "XX", 3.0, 4.0, T0), (4, "lis", None, "PT", 1.0, 1.0, T0),
        (5, "RIG ", "Upper", "LV", 1.0, 1.0, T0)],
        "feed_seq bigint, city_id string, city_name string, country string, "
        "latitude double, longitude double, sent_at timestamp")
    got = {r["city_id"]: r for r in dim_upsert(dim(spark), feed).collect()}
    assert got["rig"]["city_name"] == "Riga B" and got["lis"]["city_name"] == "Lisbon"
    assert set(got) == {"rig", "lis", "osl", "new", "RIG "}
    rejects = city_feed_rejects(feed).collect()
    assert [(r["feed_seq"], r["reason"]) for r in rejects] == [(4, "null_city_name")]


def test_bodies_must_be_one_strict_json_object(spark):
    good = body()
    a = attempts(spark, [(1, "rig", 1, 200, None, good + " trailing"), (2, "rig", 1, 200, None, good + "," + good),
                         (3, "rig", 1, 200, None, good.replace('"', "'")), (4, "rig", 1, 200, None, good),
                         (5, "rig", 1, 200, None, good + "] x"), (6, "rig", 1, 200, None, good + "],[1"),
                         (7, "rig", 1, 200, None, good + '],[{"end":"1"}'), (8, "rig", 1, 200, None, "\n " + good + " ")])
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    assert {r["request_id"]: r["body"] is not None for r in fetch_responses(a, dim).collect()} == {
        1: False, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False, 8: True}


def test_text_elements_are_not_numbers(spark):
    daily = {"time": ["2025-03-01"], **{m: [1.0] for m in WEATHER_MEASURES}}
    a = attempts(spark, [(k, "rig", 1, 200, None, body(dict(daily, precipitation_sum=[text])))
                         for k, text in enumerate(["NaN", "Infinity", None])])
    errors = {r["request_id"]: r["error"] for r in payload_check(
        a, spark.createDataFrame(CITIES, DIM_SCHEMA)).collect()}
    assert errors[0] == errors[1] == "missing variable precipitation_sum for Riga" and errors[2] is None
