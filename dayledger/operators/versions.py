"""Every version an observation has had, with the landed batches that brought and replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.operators import keyed_writes
from dayledger.spec import WEATHER


def fact_versions(facts: DataFrame, landed: DataFrame) -> DataFrame:
    """All versions of each key, from the stored row through every applied batch in batch order.

    ``from_batch`` is null for the stored row, ``to_batch`` for the newest version.  A batch that
    repeats the current values starts no version.
    """
    spec = WEATHER
    gate = keyed_writes.batch_gate(landed, None).filter("applied").select("batch_id")
    loaded = keyed_writes.typed_rows(landed.join(gate, "batch_id", "left_semi"))
    rows = facts.select(*spec.fact_columns, F.lit(None).cast("bigint").alias("from_batch")).unionByName(
        loaded.select(*spec.fact_columns, F.col("batch_id").alias("from_batch")))
    in_turn = Window.partitionBy(*spec.key).orderBy(F.col("from_batch").asc_nulls_first())
    values = F.struct(*spec.measures)
    changed = rows.withColumn("_first", F.row_number().over(in_turn) == 1).withColumn(
        "_same", F.lag(values).over(in_turn).eqNullSafe(values)).filter("_first OR NOT _same")
    return changed.select(
        *spec.key, F.row_number().over(in_turn).alias("version"), "from_batch",
        F.lead("from_batch").over(in_turn).alias("to_batch"), *spec.measures)


def facts_as_of(versions: DataFrame, batch_id: int) -> DataFrame:
    """The facts as they were after all batches up to ``batch_id``."""
    begun = F.coalesce(F.col("from_batch") <= batch_id, F.lit(True))
    held = F.coalesce(F.col("to_batch") > batch_id, F.lit(True))
    return versions.filter(begun & held).select(*WEATHER.fact_columns)
