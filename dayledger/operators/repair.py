"""Find the city that rows with an unknown id describe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.operators.crosscheck import plain_id


def with_match(landed: DataFrame, dim: DataFrame) -> DataFrame:
    """Landed rows with ``unknown`` (the id is not in ``dim``) and ``match``, the city they mean.

    The match is the only city whose id is the same apart from ASCII case and spaces around it,
    else the only one with the row's coordinates and, with the same allowance, its name.
    """
    only = F.when(F.count("*") == 1, F.min("city_id"))
    by_id = dim.groupBy(plain_id("city_id").alias("_id")).agg(only.alias("_by_id"))
    # NaN would equal NaN in the join.
    placed = dim.filter(~F.isnan("latitude") & ~F.isnan("longitude"))
    by_place = placed.groupBy(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                              plain_id("city_name").alias("_name")).agg(only.alias("_by_place"))
    known = dim.select(F.col("city_id").alias("_known")).distinct()
    joined = (landed.join(known, F.col("city_id") == F.col("_known"), "left")
              .join(by_id, plain_id("city_id") == F.col("_id"), "left")
              .join(by_place, (F.col("latitude") == F.col("_lat")) & (F.col("longitude") == F.col("_lon"))
                    & (plain_id("city_name") == F.col("_name")), "left"))
    unknown = F.col("_known").isNull()
    return joined.select(*[landed[c] for c in landed.columns], unknown.alias("unknown"),
                         F.when(unknown, F.coalesce("_by_id", "_by_place")).alias("match"))


def unknown_ids(matched: DataFrame) -> DataFrame:
    """Each unknown id as landed, the city it stands for (null if none or several) and its rows."""
    return matched.filter("unknown").groupBy("city_id", "match").agg(F.count("*").alias("rows"))


def mended_batches(matched: DataFrame) -> DataFrame:
    """The ids of all batches in which a match was found."""
    # Only rows with an unknown id have a match; saying so spares the others the search for one.
    return matched.filter(F.col("unknown") & F.col("match").isNotNull()).select("batch_id").distinct()


def repaired_rows(matched: DataFrame) -> DataFrame:
    """The landed rows under the ids of their matches; rows without one keep their own."""
    return matched.withColumn("city_id", F.coalesce("match", "city_id")).drop("unknown", "match")


def repaired_batches(matched: DataFrame) -> DataFrame:
    """All rows of every batch in which a match was found, under the repaired ids."""
    return repaired_rows(matched.join(mended_batches(matched), "batch_id", "left_semi"))
