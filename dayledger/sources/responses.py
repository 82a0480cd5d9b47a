"""Source responses: retry outcome, payload validation and flattening.

A response body is a JSON object whose ``daily`` member holds parallel arrays:
``time`` and one array per measure.  Everything here is Spark built-ins
(``from_json``, ``arrays_zip``, ``posexplode``); each request's attempts are
reduced with a grouped aggregation, so nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.spec import MAX_ATTEMPTS, WEATHER_MEASURES

_DAILY_SCHEMA = "struct<time: array<string>, " + ", ".join(
    f"{m}: array<double>" for m in WEATHER_MEASURES) + ">"


def usable_attempt(attempts: DataFrame) -> Column:
    """An attempt is usable when it has no error, status 200 and a JSON object body
    with a ``daily`` member (a JSON null member still counts as present)."""
    # Between a bracket and an end mark: anything after the object leaves the mark out of its place.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"end":"1"}]')), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return (
        F.col("error").isNull()
        & F.coalesce(F.col("http_status") == 200, F.lit(False))
        & F.coalesce(F.size(parsed) == 2, F.lit(False))
        & F.coalesce(F.map_contains_key(F.get(parsed, 0), F.lit("daily")), F.lit(False))
        & F.coalesce(F.map_contains_key(F.get(parsed, 1), F.lit("end")), F.lit(False))
    )


def _city_names(dim: DataFrame) -> DataFrame:
    return dim.select("city_id", F.col("city_name").alias("_city_name"))


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per request: the first usable attempt within the retry budget, or the failure.

    Columns: request_id, city_id, window_start, window_end, attempts, body,
    ``last_error`` (text of the last counted attempt when none was usable),
    ``usable`` (bool), ``answered_at`` (when the usable attempt was made), ``known`` (bool:
    attempts with other numbers can no longer change the outcome).
    """
    counted = attempts.filter(F.col("attempt").between(1, MAX_ATTEMPTS)).withColumn(
        "_ok", usable_attempt(attempts))
    # The same attempt can be on record twice when a window was fetched again: the newest counts.
    first_ok = F.min(F.when(F.col("_ok"), F.struct(
        F.col("attempt").alias("a"), (-F.unix_micros(F.col("requested_at").cast("timestamp"))).alias("t"),
        F.col("body").alias("b"))))
    last = F.max(F.struct(F.col("attempt").alias("a"), F.col("error").alias("e")))
    agg = counted.groupBy("request_id").agg(
        F.min("city_id").alias("city_id"),
        F.min("window_start").alias("window_start"),
        F.min("window_end").alias("window_end"),
        first_ok.alias("_first"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.col("attempt") == i).alias(f"_seen{i}") for i in range(1, MAX_ATTEMPTS + 1)],
    )
    usable = F.col("_first").isNotNull()
    # Every attempt up to the usable one is there, or up to the last one allowed.
    known = F.lit(True)
    for i in range(1, MAX_ATTEMPTS + 1):
        known = known & (F.col(f"_seen{i}") | F.coalesce(F.col("_first.a") < i, F.lit(False)))
    return agg.select(
        "request_id", "city_id", "window_start", "window_end",
        F.when(usable, F.col("_first.a")).otherwise(F.col("_n")).cast("int").alias("attempts"),
        F.col("_first.b").alias("body"),
        F.when(usable, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("_last.e"), F.lit("unusable body"))).alias("last_error"),
        usable.alias("usable"),
        F.timestamp_micros(-F.col("_first.t")).alias("answered_at"),
        known.alias("known"),
    )


def _fetch_error() -> Column:
    """What went wrong for a request without a usable response."""
    return F.concat(
        F.lit("failed to fetch "), F.coalesce(F.col("_city_name"), F.lit("")),
        F.lit(" for "), F.date_format("window_start", "yyyy-MM-dd"), F.lit(".."),
        F.date_format("window_end", "yyyy-MM-dd"), F.lit(" after "),
        F.col("attempts").cast("string"), F.lit(" attempts: "), F.col("last_error"))


def fetch_responses(attempts: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per request: attempts used, the usable body, or the fetch error text."""
    out = fetch_outcomes(attempts).join(_city_names(dim), "city_id", "left")
    return out.select("request_id", "city_id", "window_start", "window_end", "attempts",
                      "body", F.when(~F.col("usable"), _fetch_error()).alias("error"))


def _parsed_payloads(responses: DataFrame) -> DataFrame:
    """Responses with ``daily`` of their usable body parsed; mistyped arrays parse as null."""
    daily_text = F.from_json(F.col("body"), "map<string,string>")["daily"]
    return responses.withColumn(
        "_daily", F.from_json(daily_text, _DAILY_SCHEMA, {"allowNonNumericNumbers": "false"}))


def _payload_error(city: Column) -> tuple[Column, Column]:
    n_days = F.coalesce(F.size(F.col("_daily.time")), F.lit(0))
    n_days = F.when(F.col("_daily.time").isNull(), F.lit(0)).otherwise(n_days)
    error = F.lit(None).cast("string")
    for m in reversed(WEATHER_MEASURES):
        arr = F.col(f"_daily.{m}")
        error = (
            F.when(arr.isNull(), F.concat(F.lit(f"missing variable {m} for "), city))
            .when(F.size(arr) != n_days, F.concat(
                F.lit(f"length mismatch for {m} in "), city, F.lit(": "),
                F.size(arr).cast("string"), F.lit(" values against "),
                n_days.cast("string"), F.lit(" dates")))
            .otherwise(error)
        )
    return n_days.cast("int"), error


def check_outcomes(outcomes: DataFrame, dim: DataFrame) -> DataFrame:
    """All outcomes with their parsed payload, ``n_days`` and ``failure``.

    ``payload_error`` tells why a usable body cannot be flattened; ``failure`` names, for every
    request that gives no rows, its city and the fetch or payload error.
    """
    parsed = _parsed_payloads(outcomes).join(_city_names(dim), "city_id", "left")
    city = F.coalesce(F.col("_city_name"), F.lit(""))
    n_days, error = _payload_error(city)
    return (parsed.withColumn("n_days", n_days)
            .withColumn("payload_error", F.when(F.col("usable"), error))
            .withColumn("failure", F.concat(city, F.lit(": "), F.when(
                F.col("usable"), F.col("payload_error")).otherwise(_fetch_error())))
            .drop("_city_name"))


def _checked(attempts: DataFrame, dim: DataFrame) -> DataFrame:
    return check_outcomes(fetch_outcomes(attempts), dim)


def payload_check(attempts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per usable response: the number of dates and the first payload error, if any."""
    return _checked(attempts, dim).filter("usable").select(
        "request_id", "city_id", "n_days", F.col("payload_error").alias("error"))


def failures(checked: DataFrame) -> DataFrame:
    """Requests among checked outcomes that give no rows: '<city>: <fetch or payload error>'."""
    return checked.filter(F.col("failure").isNotNull()).select("request_id", "city_id", "failure")


def flatten_checked(checked: DataFrame, dim: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per date of every valid payload, with the city's attributes.

    ``keep`` names columns of ``checked`` to carry along, after the measures.
    """
    valid = checked.filter(F.col("failure").isNull())
    zipped = F.arrays_zip(F.col("_daily.time").alias("observed_date"),
                          *[F.col(f"_daily.{m}").alias(m) for m in WEATHER_MEASURES])
    rows = valid.select("request_id", "city_id", *keep, F.posexplode(zipped).alias("pos", "_r"))
    attrs = dim.select("city_id", "city_name", "country", "latitude", "longitude")
    return rows.join(attrs, "city_id").select(
        "request_id", F.col("pos").cast("int"), "city_id", "city_name", "country",
        "latitude", "longitude", F.col("_r.observed_date").alias("observed_date"),
        *[F.col(f"_r.{m}").alias(m) for m in WEATHER_MEASURES], *keep,
    )


def payload_flatten(attempts: DataFrame, dim: DataFrame) -> DataFrame:
    """The batch rows of every request whose usable payload is valid."""
    return flatten_checked(_checked(attempts, dim), dim)


def ingest_failures(attempts: DataFrame, dim: DataFrame) -> DataFrame:
    """Requests that failed to fetch or whose payload is invalid, as '<city>: <error>'."""
    return failures(_checked(attempts, dim))


def fetch_retry_summary(attempts: DataFrame) -> DataFrame:
    """Per city: requests usable at once, usable after retries, or exhausted, and attempts spent."""
    o = fetch_outcomes(attempts)
    one = F.lit(1)
    return o.groupBy("city_id").agg(
        F.count(one).cast("long").alias("requests"),
        F.count(F.when(F.col("usable") & (F.col("attempts") == 1), one)).cast("long")
        .alias("first_try"),
        F.count(F.when(F.col("usable") & (F.col("attempts") > 1), one)).cast("long")
        .alias("retried"),
        F.count(F.when(~F.col("usable"), one)).cast("long").alias("exhausted"),
        F.sum("attempts").cast("long").alias("attempts"),
    )
