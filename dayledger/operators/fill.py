"""Complete the facts with a second provider's values, without changing a stored one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.operators.crosscheck import assigned_readings, finite, in_own_unit, verdict
from dayledger.operators.quality import breaks_value_rule
from dayledger.spec import WEATHER, WEATHER_MEASURES


def _nearest_unit(measure: str) -> Column:
    """What the comparison said on the nearest day that settles the unit; the earlier of two."""
    # Both look back, the second from the end: a frame that ends with the history is read again for
    # every day, which takes the square of a city's days.
    earlier, later = [Window.partitionBy("city_id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
                      for day in (F.col("observed_date"), F.col("observed_date").desc())]
    said = F.col(f"said_{measure}")
    known = F.when(said != "differs", F.struct("observed_date", said.alias("unit")))
    before = F.last(known, ignorenulls=True).over(earlier)
    after = F.last(known, ignorenulls=True).over(later)
    nearer = F.datediff(after["observed_date"], "observed_date") < F.datediff("observed_date", before["observed_date"])
    return F.when(before.isNull() | nearer, after["unit"]).otherwise(before["unit"])


def second_source_fill(facts: DataFrame, second: DataFrame) -> DataFrame:
    """All facts, and days they lack, with missing measures taken from the second provider.

    ``filled`` names the measures taken.  A value is taken in the unit that the provider used for
    this city and measure on the nearest day on which both have it; without such a day the
    measure stays missing.  A day whose completed row would break a range or have its maximum
    below its minimum stays as it was.
    """
    stored = facts.select(*WEATHER.fact_columns, F.lit(True).alias("stored"))
    days = stored.join(assigned_readings(facts, second), ["city_id", "observed_date"], "full")
    days = days.select("*", *[
        verdict(m, F.col(m), F.col(f"second.{m}")).alias(f"said_{m}") for m in WEATHER_MEASURES])
    days = days.select("*", *[_nearest_unit(m).alias(f"unit_{m}") for m in WEATHER_MEASURES])

    def offered(m: str) -> Column:
        value = F.col(f"second.{m}")
        own = F.when(F.col(f"unit_{m}") == "agrees", value).when(
            F.col(f"unit_{m}") == "other_unit", in_own_unit(m, value))
        return F.when(F.col(m).isNull() & finite(value), own)

    offers = days.select("city_id", "observed_date", "stored", F.struct(*WEATHER_MEASURES).alias("old"),
                         F.struct(*[offered(m).alias(m) for m in WEATHER_MEASURES]).alias("new"))
    completed = offers.select("*", *[F.coalesce(f"old.{m}", f"new.{m}").alias(m) for m in WEATHER_MEASURES])
    sound = ~F.coalesce(breaks_value_rule(WEATHER), F.lit(False))
    names = F.filter(F.array(*[F.when(F.col(f"new.{m}").isNotNull(), F.lit(m)) for m in WEATHER_MEASURES]),
                     lambda name: name.isNotNull())
    day = F.struct("city_id", "observed_date", "stored", *[
        F.when(F.col("sound"), F.col(m)).otherwise(F.col(f"old.{m}")).alias(m) for m in WEATHER_MEASURES],
        F.when(F.col("sound"), names).otherwise(F.array().cast("array<string>")).alias("filled"))
    # As a generated row, a day is completed once; Spark would otherwise write the whole completion
    # into the filter again, once for every use of a measure.
    return (completed.withColumn("sound", sound).select(F.inline(F.array(day)))
            .filter(F.col("stored") | (F.size("filled") > 0)).drop("stored"))
