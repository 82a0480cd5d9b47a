"""Made-up readings of a second provider against made-up facts."""

import datetime as dt
import math

import pytest
from dayledger.operators.crosscheck import crosscheck
from dayledger.operators.fill import second_source_fill
from dayledger.spec import FACT_SCHEMA, WEATHER_MEASURES

READINGS = ("reading_id bigint, city_id string, observed_date date, "
            + ", ".join(f"{m} double" for m in WEATHER_MEASURES) + ", published_at timestamp")
LOADED = dt.datetime(2025, 4, 1)


def day(k):
    return dt.date(2025, 3, 1) + dt.timedelta(days=k)


def weather(k, **measures):
    """Clearly different weather from one day to the next."""
    mean = 10.0 if k % 2 else -5.0
    return dict(zip(WEATHER_MEASURES, [mean + 4, mean - 4, mean, 2.0, 20.0], strict=True)) | measures


def other_units(values):
    return {m: v * 1.8 + 32 if m.startswith("temp") else v / 3.6 if m.startswith("wind") else v for m, v in values.items()}


def tables(spark, facts, readings):
    return (spark.createDataFrame([(c, day(k), *v.values(), LOADED) for c, k, v in facts], FACT_SCHEMA),
            spark.createDataFrame([(i, c, day(k), *v.values(), dt.datetime(2025, 4, n))
                                   for i, (c, k, v, n) in enumerate(readings)], READINGS))


def verdicts(spark, facts, readings):
    return {(r.city_id, (r.observed_date - day(0)).days, r.measure): (r.second_value, r.verdict)
            for r in crosscheck(*tables(spark, facts, readings)).collect()}


def test_close_values_agree_and_the_reading_published_last_counts(spark):
    facts = [("rig", 0, weather(0)), ("rig", 1, weather(1, windspeed_10m_max=90.0, precipitation_sum=None))]
    readings = [(" RIG", 0, weather(0, precipitation_sum=math.nan), 2), ("rig", 0, weather(1), 1), ("Rig ", 1, weather(1), 1)]
    found = verdicts(spark, facts, readings)
    assert len(found) == 8
    assert {k for k, v in found.items() if v[1] != "agrees"} == {("rig", 1, "windspeed_10m_max")}


def test_late_stations_are_compared_with_the_next_day(spark):
    for n, late in ((9, False), (10, True)):
        facts = [("lis", k, weather(k)) for k in range(n)]
        found = verdicts(spark, facts, [("lis", k + 1, weather(k), 1) for k in range(n)])
        assert all((v[1] == "agrees") == late for k, v in found.items() if k[2].startswith("temp"))


def test_values_in_other_units_are_told_apart(spark):
    found = verdicts(spark, [("osl", 1, weather(1))], [("osl", 1, other_units(weather(1)), 1)])
    assert {k[2]: v[1] for k, v in found.items()} == {
        m: "agrees" if m == "precipitation_sum" else "other_unit" for m in WEATHER_MEASURES}


def filled(spark, facts, readings):
    return {(r.city_id, (r.observed_date - day(0)).days): (r.filled, {m: r[m] for m in WEATHER_MEASURES})
            for r in second_source_fill(*tables(spark, facts, readings)).collect()}


def test_missing_days_and_measures_take_the_unit_of_the_nearest_day(spark):
    facts = [("rig", 2, weather(2)), ("rig", 3, weather(3, precipitation_sum=None)), ("rig", 8, weather(8)), ("new", 1, weather(1))]
    readings = [("RIG", k, weather(k) if k < 6 else other_units(weather(k)), 1) for k in range(10) if k != 4]
    found = filled(spark, facts, readings)
    assert found.keys() == {("rig", k) for k in range(10) if k != 4} | {("new", 1)}
    for k in (0, 1, 9):
        names, values = found["rig", k]
        assert names == list(WEATHER_MEASURES) and values == pytest.approx(weather(k))
    assert found["rig", 3] == (["precipitation_sum"], weather(3))
    assert found["rig", 2] == ([], weather(2)) and found["new", 1] == ([], weather(1))
    # As far from either: the earlier day's unit counts.  Nearer to the later: converted.
    assert found["rig", 5][1] == pytest.approx(weather(5)) and found["rig", 7][1] == pytest.approx(weather(7))


def test_a_fill_that_breaks_a_rule_is_left_out(spark):
    facts = [("rig", 0, weather(0)), ("rig", 1, weather(1, temperature_2m_max=None, precipitation_sum=None))]
    readings = [("rig", 0, weather(0), 1), ("rig", 1, weather(1, temperature_2m_max=-30.0), 1),
                ("rig", 2, weather(2, precipitation_sum=-1.0), 1), ("rig", 3, weather(3, windspeed_10m_max=math.inf), 1)]
    found = filled(spark, facts, readings)
    assert found["rig", 1] == ([], weather(1, temperature_2m_max=None, precipitation_sum=None))
    assert ("rig", 2) not in found and found["rig", 3][0] == list(WEATHER_MEASURES[:4])


def test_a_long_history_is_not_read_again_for_every_day(spark):
    days = second_source_fill(*tables(spark, [("rig", 0, weather(0))], [("rig", 1, weather(1), 1)]))
    plan = days._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "specifiedwindowframe" in plan and "unboundedfollowing" not in plan
