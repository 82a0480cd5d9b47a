"""Heat waves: runs of days that are hot for their city and time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.operators.crosscheck import finite

YEAR_DAYS = 365
# Days around a date whose values, from every year, say what is hot; and the share below that.
AROUND, HOT_PERCENT = 7, 90
LEAST_DAYS = 3


def day_of_year(date):
    """1 to 365 in every year; 29 February counts as the 28th."""
    leap = F.dayofyear(F.last_day(F.make_date(F.year(date), F.lit(2), F.lit(1)))) == 60
    return F.dayofyear(date) - F.when(leap & (F.dayofyear(date) >= 60), 1).otherwise(0)


def hot_from(days: DataFrame) -> DataFrame:
    """Per city and day of the year, the least value that so many per cent do not exceed."""
    values = days.groupBy("city_id", "day").agg(F.collect_list("value").alias("own"))
    # The first days stand after the last ones again, and the last before the first.
    turns = F.array(*[F.col("day") + k * YEAR_DAYS for k in (-1, 0, 1)])
    near = Window.partitionBy("city_id").orderBy("at").rangeBetween(-AROUND, AROUND)
    ranked = F.sort_array("near")
    place = F.expr(f"(size(near) * {HOT_PERCENT} + 99) div 100").cast("int")
    return (values.withColumn("at", F.explode(turns)).filter(F.col("at").between(1 - AROUND, YEAR_DAYS + AROUND))
            .withColumn("near", F.flatten(F.collect_list("own").over(near)))
            .filter(F.col("at") == F.col("day")).select("city_id", "day", F.element_at(ranked, place).alias("threshold")))


def heat_waves(facts: DataFrame) -> DataFrame:
    """Each city's runs of at least three hot days in a row.

    A date is hot if its maximum temperature is above the 90th percentile of the city's values
    from up to a week around that day of any year.  ``excess`` adds up how far above.  A date
    without a finite value ends a run.
    """
    value = F.col("temperature_2m_max")
    days = facts.filter(finite(value)).select(
        "city_id", "observed_date", value.alias("value"), day_of_year(F.col("observed_date")).alias("day"))
    hot = days.join(hot_from(days), ["city_id", "day"]).filter("value > threshold")
    place = F.row_number().over(Window.partitionBy("city_id").orderBy("observed_date"))
    return (hot.withColumn("run", F.date_sub("observed_date", place)).groupBy("city_id", "run")
            .agg(F.min("observed_date").alias("start_date"), F.max("observed_date").alias("end_date"),
                 F.count("*").cast("int").alias("days"), F.max("value").alias("peak"),
                 F.sum(F.col("value") - F.col("threshold")).alias("excess"))
            .filter(F.col("days") >= LEAST_DAYS).drop("run"))
