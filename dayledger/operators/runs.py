"""Run-log analytics: the newest runs, unfinished runs and rows outside a run's window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions.dates import iso_date


def recent_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest runs, newest first (ties by run id); a null verdict shows as FAIL."""
    top = runs.orderBy(F.col("started_at").desc(), F.col("run_id").asc()).limit(k)
    # ``top`` holds at most k rows, so this window is tiny.
    w = Window.orderBy(F.col("started_at").desc(), F.col("run_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "run_id", "started_at", "status", F.col("rows_loaded").cast("long"),
        F.when(F.col("quality_passed"), F.lit("pass")).otherwise(F.lit("FAIL")).alias("quality"),
    )


def unfinished_runs(runs: DataFrame) -> DataFrame:
    """Runs that never finished, and whether a later run of the same batch finished."""
    finished = (
        runs.filter(F.col("finished_at").isNotNull() & F.col("batch_id").isNotNull())
        .groupBy("batch_id").agg(F.max("started_at").alias("_last_finished_start"))
    )
    open_runs = runs.filter(F.col("finished_at").isNull())
    return open_runs.join(finished, "batch_id", "left").select(
        "run_id", "batch_id", "started_at",
        F.coalesce(F.col("_last_finished_start") > F.col("started_at"), F.lit(False))
        .alias("resolved"),
    )


def run_windows(runs: DataFrame) -> DataFrame:
    """Per batch with a logged run: the window of its newest run (ties by run id)."""
    # Smallest (-started_at, run_id) is the newest run, ties by ascending run id.
    order = F.struct(
        (-F.unix_micros("started_at")).alias("k"), F.col("run_id").alias("r"),
        F.col("target_start").alias("s"), F.col("target_end").alias("e"))
    return (
        runs.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id").agg(F.min(order).alias("_w"))
        .select("batch_id", F.col("_w.s").alias("target_start"), F.col("_w.e").alias("target_end"))
    )


def out_of_window_rows(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows dated outside the window their batch's run requested."""
    rows = landed.select("batch_id", "city_id", iso_date("observed_date").alias("observed_date")) \
        .filter(F.col("observed_date").isNotNull())
    joined = rows.join(run_windows(runs), "batch_id")
    offset = (
        F.when(F.col("observed_date") < F.col("target_start"),
               F.datediff("observed_date", "target_start"))
        .when(F.col("observed_date") > F.col("target_end"),
              F.datediff("observed_date", "target_end"))
    )
    return joined.select("batch_id", "city_id", "observed_date",
                         offset.cast("int").alias("offset_days")).filter(
        F.col("offset_days").isNotNull())
