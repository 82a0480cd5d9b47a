"""Compare stored observations with a second provider's values.

A range check cannot see a plausible but wrong value; another provider's reading of the same
city and day can.  Providers also differ for harmless reasons, which would bury the real errors:

* a day is published again: the reading published last counts (ties: the greatest reading id);
* city ids differ in ASCII case or have spaces around them;
* a station's readings belong to the day before: such a station is recognised because its mean
  temperature is near the next day's reading on clearly more days than near the same day's;
* values come in °F or m/s: they are converted where that makes them agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.spec import WEATHER_MEASURES

# Largest difference, per measure, that two sound providers show: °C, °C, °C, mm, km/h.
TOLERANCES = dict(zip(WEATHER_MEASURES, (3.05, 3.05, 3.05, 20.05, 6.05), strict=True))
# A station is late if its mean temperature is so near to the next day's reading on so many more
# days than to the same day's.
ALIGN_BY, NEAR, MORE_DAYS = "temperature_2m_mean", 1.05, 10
# A conversion must bring the values closer by more than rounding does.
CLOSER = 1e-9


def plain_id(city_id: Column | str) -> Column:
    """A city id without spaces around it and with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(city_id), capitals, capitals.lower())


def finite(value: Column) -> Column:
    """Whether a value is present and neither NaN nor infinite."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), F.lit(False))


def readings_by_day(second: DataFrame) -> DataFrame:
    """Per plain city id and day, the last published reading of that day and of the next.

    Every reading counts for two days, so one aggregation finds both.
    """
    days = F.array(F.struct(F.lit(0).alias("ahead"), F.col("observed_date").alias("day")),
                   F.struct(F.lit(1).alias("ahead"), F.date_sub("observed_date", 1).alias("day")))
    values = F.struct(*WEATHER_MEASURES)
    age = F.struct("published_at", "reading_id")
    return (
        second.select(plain_id("city_id").alias("plain_id"), values.alias("_values"),
                      age.alias("_age"), F.inline(days))
        .groupBy("plain_id", F.col("day").alias("observed_date"))
        .agg(F.max_by("_values", F.when(F.col("ahead") == 0, F.col("_age"))).alias("_same"),
             F.max_by("_values", F.when(F.col("ahead") == 1, F.col("_age"))).alias("_next"))
    )


def assigned_readings(facts: DataFrame, second: DataFrame) -> DataFrame:
    """``second``, the reading that belongs to each day of each ``city_id`` in the facts."""
    readings = readings_by_day(second)
    known = facts.select("city_id", "observed_date", ALIGN_BY, plain_id("city_id").alias("plain_id"))

    def near(reading: str) -> Column:
        value = F.col(f"{reading}.{ALIGN_BY}")
        return F.when(finite(F.col(ALIGN_BY)) & finite(value) & (F.abs(F.col(ALIGN_BY) - value) <= NEAR), 1).otherwise(0)

    cities = (known.join(readings, ["plain_id", "observed_date"], "left").groupBy("city_id", "plain_id")
              .agg((F.sum(near("_next") - near("_same")) >= MORE_DAYS).alias("late")))
    return cities.join(readings, "plain_id").select(
        "city_id", "observed_date", F.when(F.col("late"), F.col("_next")).otherwise(F.col("_same")).alias("second")
    ).filter(F.col("second").isNotNull())


def in_own_unit(measure: str, value: Column) -> Column:
    """A value in °F or m/s as °C or km/h; other measures have one unit only."""
    if measure.startswith("temperature"):
        return (value - 32) / 1.8
    if measure.startswith("windspeed"):
        return value * 3.6
    return value


def verdict(measure: str, value: Column, second: Column) -> Column:
    """``agrees``, ``differs`` or ``other_unit``; null unless both values are finite numbers."""
    apart, converted = F.abs(value - second), F.abs(value - in_own_unit(measure, second))
    tolerance = TOLERANCES[measure]
    return F.when(finite(value) & finite(second), F.when(
        (converted < apart - CLOSER) & (converted <= tolerance), F.lit("other_unit"))
        .when(apart <= tolerance, F.lit("agrees")).otherwise(F.lit("differs")))


def crosscheck(facts: DataFrame, second: DataFrame) -> DataFrame:
    """One row per stored value that the second provider has too, with the ``verdict`` on it.

    ``second_value`` is as published.  Values that are missing or not finite are not compared.
    """
    pairs = facts.join(assigned_readings(facts, second), ["city_id", "observed_date"])
    compared = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"second.{m}").alias("second_value"),
        verdict(m, F.col(m), F.col(f"second.{m}")).alias("verdict")) for m in WEATHER_MEASURES])
    return pairs.select("city_id", "observed_date", F.inline(compared)).filter(F.col("verdict").isNotNull())
