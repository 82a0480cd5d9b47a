"""Source request planning: one request per city and date window, as a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.numbers import shortest_float_text
from dayledger.spec import DEFAULT_ENDPOINT, SOURCE_LAG_DAYS, WEATHER_MEASURES

def resolve_window(today: dt.date, days: int = 1, end: dt.date | None = None,
                   start: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The inclusive window: ``end`` defaults to the last settled day, ``start`` to
    ``end - (days - 1)``; an explicit ``start`` overrides ``days``."""
    if days < 1:
        raise ValueError("days must be at least 1")
    end = end or today - dt.timedelta(days=SOURCE_LAG_DAYS)
    start = start or end - dt.timedelta(days=days - 1)
    if end < start:
        raise ValueError(f"end {end} precedes start {start}")
    return start, end


def request_url(endpoint: str, start: Column, end: Column) -> Column:
    """``endpoint?latitude=..&longitude=..&start_date=..&end_date=..&daily=..&timezone=UTC``.

    Coordinates print as the shortest text that reads back as the same double;
    every value is form-encoded.
    """
    def param(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + "="), F.url_encode(value))

    return F.concat_ws(
        "&",
        F.concat(F.lit(endpoint + "?"), param("latitude", shortest_float_text(F.col("latitude")))),
        param("longitude", shortest_float_text(F.col("longitude"))),
        param("start_date", F.date_format(start, "yyyy-MM-dd")),
        param("end_date", F.date_format(end, "yyyy-MM-dd")),
        param("daily", F.lit(",".join(WEATHER_MEASURES))),
        param("timezone", F.lit("UTC")),
    )


def request_plan(dim: DataFrame, today: dt.date, days: int = 1, end: dt.date | None = None,
                 start: dt.date | None = None, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """One request per city in ``dim`` over the resolved window; a reversed window is an error."""
    s, e = resolve_window(today, days, end, start)
    return dim.select(
        "city_id",
        F.lit(s).alias("start_date"),
        F.lit(e).alias("end_date"),
        request_url(endpoint, F.lit(s), F.lit(e)).alias("url"),
    )


def gap_backfill_requests(facts: DataFrame, dim: DataFrame, start: dt.date, end: dt.date,
                          endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """The fewest requests covering every missing date of every city in ``start..end``."""
    from dayledger.operators.analytics import missing_ranges

    ranges = missing_ranges(facts, dim, start, end)
    coords = dim.select("city_id", "latitude", "longitude")
    return ranges.join(coords, "city_id").select(
        "city_id", "start_date", "end_date",
        request_url(endpoint, F.col("start_date"), F.col("end_date")).alias("url"),
    )
