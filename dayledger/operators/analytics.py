"""Rollups, gaps, freshness and report data over the fact table and the dimension.

Rollups aggregate the facts by key first and join the dimension afterwards: the
join then sees one row per group instead of one per fact, and Spark chooses a
broadcast of the dimension when its measured size allows.  Per-entity windows
(gap detection) are bounded by the calendar, not by the data volume: facts hold
at most one row per entity and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions.dates import iso_date
from dayledger.functions.numbers import round_half_away
from dayledger.functions.ranking import with_position
from dayledger.spec import WEATHER, TableSpec

DIM_COLUMNS = ("city_id", "city_name", "country", "latitude", "longitude")


def _date_lit(d: dt.date | str):
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def fact_with_dim(facts: DataFrame, dim: DataFrame, spec: TableSpec = WEATHER) -> DataFrame:
    """Each fact with its entity's attributes; facts of unknown entities drop out."""
    return facts.select(*spec.fact_columns).join(dim.select(*DIM_COLUMNS), spec.entity, "inner")


def gold_monthly_city(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per city and calendar month: days observed, mean temperature, extremes,
    total precipitation and mean maximum wind, rounded to 2 decimals."""
    monthly = (
        facts.groupBy("city_id", F.trunc("observed_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days_observed"),
            F.avg("temperature_2m_mean").alias("avg_temp_mean"),
            F.max("temperature_2m_max").alias("max_temp"),
            F.min("temperature_2m_min").alias("min_temp"),
            F.sum("precipitation_sum").alias("total_precipitation"),
            F.avg("windspeed_10m_max").alias("avg_max_windspeed"),
        )
    )
    values = ["avg_temp_mean", "max_temp", "min_temp", "total_precipitation", "avg_max_windspeed"]
    return monthly.join(dim.select("city_id", "city_name", "country"), "city_id").select(
        "city_id", "city_name", "country", "month",
        F.col("days_observed").cast("long").alias("days_observed"),
        *[round_half_away(F.col(v)).alias(v) for v in values],
    )


def gold_city_summary(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per city over all history: days observed, first and last date, mean
    temperature, mean diurnal range (mean of per-row max - min) and total precipitation."""
    summary = facts.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
        F.avg("temperature_2m_mean").alias("avg_temp_mean"),
        F.avg(F.col("temperature_2m_max") - F.col("temperature_2m_min")).alias("avg_diurnal_range"),
        F.sum("precipitation_sum").alias("total_precipitation"),
    )
    return summary.join(dim.select("city_id", "city_name", "country"), "city_id").select(
        "city_id", "city_name", "country",
        F.col("days_observed").cast("long").alias("days_observed"),
        "first_date", "last_date",
        *[round_half_away(F.col(v)).alias(v)
          for v in ("avg_temp_mean", "avg_diurnal_range", "total_precipitation")],
    )


def latest_date(facts: DataFrame) -> DataFrame:
    """One row: the newest observation date, null when there are no facts."""
    return facts.agg(F.max("observed_date").alias("latest"))


def freshness_days(facts: DataFrame, today: dt.date | str) -> DataFrame:
    """One row: days from the newest observation to ``today`` (global, may be negative)."""
    return facts.agg(F.datediff(_date_lit(today), F.max("observed_date")).alias("freshness"))


def warehouse_status(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """One row: fact rows, dimension rows and the newest observation date."""
    f = facts.agg(F.count(F.lit(1)).alias("fact_rows"), F.max("observed_date").alias("latest"))
    c = dim.agg(F.count(F.lit(1)).alias("cities"))
    # Both sides are single-row aggregates, so the cross join is one row.
    return f.crossJoin(c).select(
        F.col("fact_rows").cast("long"), F.col("cities").cast("long"), "latest")


def city_freshness(facts: DataFrame, dim: DataFrame, today: dt.date | str) -> DataFrame:
    """Per city in the dimension: its newest observation and its lag behind ``today``."""
    latest = facts.groupBy("city_id").agg(F.max("observed_date").alias("latest"))
    return dim.select("city_id").join(latest, "city_id", "left").select(
        "city_id", "latest", F.datediff(_date_lit(today), F.col("latest")).alias("lag_days"))


def diurnal_ranking(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Cities by ascending mean diurnal range with a label and the mean
    temperature scaled to 0..1 (0 when all means are equal)."""
    summary = gold_city_summary(facts, dim)
    bounds = summary.agg(F.min("avg_temp_mean").alias("_lo"), F.max("avg_temp_mean").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    scaled = (
        F.when(F.col("avg_temp_mean").isNull(), F.lit(None).cast("double"))
        .when(span == 0, F.lit(0.0))
        .otherwise((F.col("avg_temp_mean") - F.col("_lo")) / span)
    )
    # ``bounds`` is one row, so the cross join adds two columns and no rows.
    labelled = summary.crossJoin(bounds).select(
        "city_id",
        F.concat(F.col("city_name"), F.lit(" ("), F.col("country"), F.lit(")")).alias("label"),
        "avg_diurnal_range",
        scaled.alias("temp_scaled"),
    )
    ranked = with_position(
        labelled, [F.col("avg_diurnal_range").asc_nulls_last(), F.col("city_id").asc()])
    return ranked.select("position", "city_id", "label", "avg_diurnal_range", "temp_scaled")


def monthly_series(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Month-ordered mean temperature per city name (cities sharing a name share a series)."""
    return (
        gold_monthly_city(facts, dim)
        .select("city_name", "month", "avg_temp_mean")
        .orderBy("city_name", "month", F.col("avg_temp_mean").asc_nulls_last())
    )


def _present_dates(facts: DataFrame) -> DataFrame:
    return facts.select("city_id", "observed_date").distinct()


def _gaps_between(points: DataFrame) -> DataFrame:
    """Maximal runs of missing days between consecutive present dates of each city."""
    w = Window.partitionBy("city_id").orderBy("observed_date")
    prev = points.withColumn("_prev", F.lag("observed_date").over(w))
    return prev.filter(F.datediff("observed_date", "_prev") > 1).select(
        "city_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("observed_date", 1).alias("gap_end"),
    )


def gap_runs(facts: DataFrame) -> DataFrame:
    """Per city in the facts: each run of consecutive missing days inside its own history."""
    return _gaps_between(_present_dates(facts)).withColumn(
        "days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))


def missing_ranges(facts: DataFrame, dim: DataFrame, start: dt.date | str,
                   end: dt.date | str) -> DataFrame:
    """Per city in the dimension: the runs of dates in ``start..end`` without a fact row.

    Computed from the present dates plus one sentinel day on each side of the
    range, so the work grows with the facts and the gaps, never with
    cities x days.
    """
    s, e = _date_lit(start), _date_lit(end)
    known = dim.select("city_id").distinct()
    inside = (
        facts.filter((F.col("observed_date") >= s) & (F.col("observed_date") <= e))
        .join(known, "city_id", "left_semi")
        .select("city_id", "observed_date")
    )
    sentinels = known.select("city_id", F.date_sub(s, 1).alias("observed_date")).unionByName(
        known.select("city_id", F.date_add(e, 1).alias("observed_date")))
    runs = _gaps_between(inside.unionByName(sentinels).distinct())
    # Reversed ranges have no dates at all.
    return runs.filter(s <= e).select(
        "city_id", F.col("gap_start").alias("start_date"), F.col("gap_end").alias("end_date"))


def missing_dates(facts: DataFrame, dim: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Per city in the dimension, every date in ``start..end`` with no fact row."""
    ranges = missing_ranges(facts, dim, start, end)
    return ranges.select(
        "city_id",
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias(
            "missing_date"),
    )


def fact_dim_coverage(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Every city id in the facts or the dimension: whether the dimension has it, and
    its fact rows."""
    counts = facts.groupBy("city_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    known = dim.select("city_id", F.lit(True).alias("in_cities")).distinct()
    return known.join(counts, "city_id", "full").select(
        "city_id",
        F.coalesce(F.col("in_cities"), F.lit(False)).alias("in_cities"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
    )


def anomaly_baseline(facts: DataFrame) -> DataFrame:
    """Per city and calendar month: count, mean and sample standard deviation of
    the non-null, non-NaN mean temperatures."""
    t = F.col("temperature_2m_mean")
    valid = facts.filter(t.isNotNull() & ~F.isnan(t))
    return valid.groupBy("city_id", F.month("observed_date").alias("month_of_year")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("_sd"),
    ).select("city_id", F.col("month_of_year").cast("int"), "n", "mean",
             F.when(F.col("n") >= 2, F.col("_sd")).alias("std"))


def anomaly_flags(landed: DataFrame, facts: DataFrame, z0: float = 4.0,
                  min_n: int = 30) -> DataFrame:
    """Landed mean temperatures inside the fixed range but more than ``z0``
    standard deviations from the city's own history for that calendar month."""
    t = F.col("temperature_2m_mean")
    low, high = WEATHER.ranges["temperature_2m_mean"]
    rows = landed.select(
        "batch_id", "city_id", iso_date("observed_date").alias("observed_date"),
        t.alias("value"),
    ).filter(
        F.col("city_id").isNotNull() & F.col("observed_date").isNotNull()
        & F.col("value").isNotNull() & ~F.isnan("value")
        & (F.col("value") >= low) & (F.col("value") <= high)
    ).withColumn("month_of_year", F.month("observed_date"))
    base = anomaly_baseline(facts).filter((F.col("n") >= min_n) & (F.col("std") > 0))
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return (
        rows.join(base, ["city_id", "month_of_year"])
        .select("batch_id", "city_id", "observed_date", "value", z.alias("z"))
        .filter(F.abs("z") > z0)
    )


def landed_key_cardinality(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct keys and cities.

    Keys are compared as raw strings with null as a value; wrapping them in a
    struct keeps null keys countable.
    """
    return landed.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct(F.struct("city_id", "observed_date"), rsd).cast("double")
        .alias("keys"),
        F.approx_count_distinct(F.struct("city_id"), rsd).cast("double").alias("cities"),
    )


def corrections_history(landed: DataFrame) -> DataFrame:
    """Keys landed by more than one batch: how many batches, how many distinct
    measure tuples, and the first and last batch.

    One aggregation per key.  Re-sends are the common case (most keys land more
    than once), so pre-filtering single-batch keys would only add shuffles.
    """
    rows = landed.select(
        "batch_id", "city_id", iso_date("observed_date").alias("observed_date"),
        F.struct("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
                 "precipitation_sum", "windspeed_10m_max").alias("_m"),
    ).filter(F.col("city_id").isNotNull() & F.col("observed_date").isNotNull())
    return (
        rows.groupBy("city_id", "observed_date")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("_m").alias("versions"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter(F.col("batches") > 1)
        .select("city_id", "observed_date", F.col("batches").cast("long"),
                F.col("versions").cast("long"), "first_batch", "last_batch")
    )
