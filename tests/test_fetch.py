import datetime as dt
import json
import sys

from pyspark import cloudpickle

from dayledger.sources.fetch import fetch_one, fetch_requests
from dayledger.sources.requests import request_plan
from dayledger.sources.responses import fetch_responses, payload_flatten
from dayledger.spec import DIM_SCHEMA, WEATHER_MEASURES
from rows import CITIES


class FakeSource:
    """A made-up source: per city, a list of responses to give in turn."""

    def __init__(self, script, by_latitude):
        self.script = script
        self.by_latitude = by_latitude

    def __call__(self, url, timeout):
        lat = url.split("latitude=")[1].split("&")[0]
        city = self.by_latitude[lat]
        calls = self.script[city]
        if len(calls) > 1:
            item = calls.pop(0)
        else:
            item = calls[0]
        if isinstance(item, Exception):
            raise item
        return item


def good_body():
    daily = {"time": ["2026-11-22"], **{m: [1.0] for m in WEATHER_MEASURES}}
    return json.dumps({"daily": daily})


def test_fetch_retries_and_resolves(spark):
    # The fake source travels to the executors by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    dim = spark.createDataFrame(CITIES, DIM_SCHEMA)
    plan = request_plan(dim, dt.date(2026, 11, 28), endpoint="https://example.org/archive")
    source = FakeSource({
        "rig": [TimeoutError("timed out"), TimeoutError("timed out"), (200, good_body())],
        "lis": [(503, "busy")],
        "osl": [(200, "{not json"), (200, good_body())],
    }, {str(c[3]): c[0] for c in CITIES})
    attempts = fetch_requests(plan, transport=source, concurrency=1,
                              sleep=lambda seconds: None).cache()
    got = {r["city_id"]: r for r in fetch_responses(attempts, dim).collect()}
    assert got["rig"]["attempts"] == 3 and got["rig"]["error"] is None
    assert got["osl"]["attempts"] == 2
    assert got["lis"]["attempts"] == 4
    assert got["lis"]["error"].endswith("after 4 attempts: HTTP Error 503")
    assert payload_flatten(attempts, dim).count() == 2


def test_backoff_doubles_between_attempts():
    waits = []
    calls = [TimeoutError("timed out"), (429, "slow down"), (200, '{"x": 1}'), (200, "{}")]

    def transport(url, timeout):
        item = calls.pop(0)
        if isinstance(item, Exception):
            raise item
        return item

    attempts = fetch_one("u", transport, 4, 2.0, 30.0, waits.append)
    assert [a[0] for a in attempts] == [1, 2, 3, 4]
    assert [a[3] for a in attempts] == ["timed out", "HTTP Error 429", None, None]
    assert waits == [2.0, 4.0, 8.0]
    assert len(fetch_one("u", lambda u, t: (200, '{"daily": {}}'), 4, 2.0, 30.0,
                         waits.append)) == 1
