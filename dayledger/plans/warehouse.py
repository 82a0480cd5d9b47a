"""The warehouse and the jobs that change it: gated loads, gold rollups, history.

A ``Warehouse`` is a folder holding the month-partitioned fact table, versioned
dimension and city-summary tables, the month-partitioned monthly rollup, the
append-only run log, the bronze landing zone, quality reports and CSV exports.
Only verdicts, counts and short lists of touched months reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from dayledger.operators import analytics, keyed_writes, quality
from dayledger.sources import bronze, csv_history, fs, responses
from dayledger.sources.store import (
    BUCKET, MONTH, SOURCE_BATCH, FactStore, MonthTable, PendingChanges, RunLog, TableFolder,
)
from dayledger.spec import DIM_SCHEMA, FACT_SCHEMA, MESSAGE_LIMIT, RUN_LOG_SCHEMA

GOLD_MONTHLY_SCHEMA = T.StructType([
    T.StructField("city_id", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("days_observed", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("avg_temp_mean", "max_temp", "min_temp", "total_precipitation", "avg_max_windspeed")],
    T.StructField(MONTH, T.DateType()),
])
GOLD_MONTHLY_COLUMNS = ["city_id", "city_name", "country", MONTH, "days_observed",
                        "avg_temp_mean", "max_temp", "min_temp", "total_precipitation",
                        "avg_max_windspeed"]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_id_for_batch(batch_id: int) -> str:
    """A stable 12-hex-digit run id per landed batch, so a replay logs nothing new."""
    return hashlib.sha256(f"batch-{batch_id}".encode()).hexdigest()[:12]


def run_id_column(batch: str = "batch_id"):
    """The same id as :func:`run_id_for_batch`, computed on the executors."""
    return F.substring(F.sha2(F.concat(F.lit("batch-"), F.col(batch).cast("string")), 256), 1, 12)


class Warehouse:
    """All stored tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts = FactStore(spark, f"{root}/facts")
        self.dim = TableFolder(spark, f"{root}/dim_city")
        self.gold_monthly = MonthTable(spark, f"{root}/gold_monthly_city", GOLD_MONTHLY_SCHEMA)
        self.gold_summary = TableFolder(spark, f"{root}/gold_city_summary")
        self.run_log = RunLog(spark, f"{root}/run_log")
        self.pending = PendingChanges(spark, f"{root}/pending_changes")
        self.backfill_failures = TableFolder(spark, f"{root}/backfill_failures")
        self.bronze = f"{root}/bronze"
        # One JSON file for each checked batch.
        self.reports = f"{root}/reports"
        self.exports = f"{root}/exports"

    @classmethod
    def create(cls, spark: SparkSession, root: str, dim: DataFrame,
               facts: DataFrame | None = None) -> "Warehouse":
        """A new warehouse seeded with a dimension and, optionally, existing facts."""
        wh = cls(spark, root)
        wh.dim.write_version(dim.select(*DIM_SCHEMA.fieldNames()))
        if facts is not None:
            wh.facts.initialise(facts)
        return wh

    def recover(self) -> int:
        """Finish any table change a stopped job left staged."""
        return self.facts.recover() + self.gold_monthly.recover()

    def read_dim(self) -> DataFrame:
        return self.dim.read()

    def read_facts(self) -> DataFrame:
        return self.facts.facts()

    def read_gold_monthly(self) -> DataFrame:
        return self.gold_monthly.read().select(*GOLD_MONTHLY_COLUMNS)


# Gold rollups ---------------------------------------------------------------------

def rebuild_gold(wh: Warehouse) -> DataFrame:
    """Replace both rollups with fresh versions; returns (name, rows) read back."""
    wh.recover()
    facts, dim = wh.read_facts(), wh.read_dim()
    wh.gold_monthly.replace_all(analytics.gold_monthly_city(facts, dim))
    wh.gold_summary.write_version(analytics.gold_city_summary(facts, dim))
    counts = [("gold_monthly_city", wh.gold_monthly.read().count()),
              ("gold_city_summary", wh.gold_summary.read().count())]
    return wh.spark.createDataFrame(counts, "name string, rows bigint")


def refresh_gold(wh: Warehouse, touched: DataFrame) -> None:
    """Bring both rollups in line after a change to the touched (city_id, month) pairs."""
    touched = touched.select("city_id", MONTH).distinct().persist(StorageLevel.DISK_ONLY)
    try:
        refresh_gold_months(wh, touched)
        refresh_gold_summary(wh, touched)
    finally:
        touched.unpersist()


def refresh_gold_summary(wh: Warehouse, touched: DataFrame) -> None:
    """Recompute only the summary rows of the touched cities; other rows stay as stored."""
    cities = touched.select("city_id").distinct()
    facts = wh.read_facts().join(cities, "city_id", "left_semi")
    fresh = analytics.gold_city_summary(facts, wh.read_dim())
    kept = wh.gold_summary.read().join(cities, "city_id", "left_anti").select(*fresh.columns)
    wh.gold_summary.write_version(kept.unionByName(fresh))


def publish(wh: Warehouse) -> None:
    """Bring the rollups and the CSV export in line with every noted change of facts or names.

    Only rollup rows of noted cities and months, and export files with changed facts, are
    written again.  Notes are settled last, so a stopped run is repeated in full by the next.
    """
    notes = wh.pending.open_notes()
    if not notes:
        return
    touched = wh.pending.read(notes)
    if wh.gold_summary.current() is None:
        rebuild_gold(wh)
    else:
        refresh_gold(wh, touched)
    new_facts = touched.filter("facts_changed")
    if not new_facts.isEmpty():
        csv_history.refresh_export(wh.read_facts(), wh.exports, new_facts)
    wh.pending.settle(notes)


def settle(wh: Warehouse) -> None:
    """Finish whatever a stopped job left half done, before a new change."""
    wh.recover()
    publish(wh)


def change_dimension(wh: Warehouse, feed: DataFrame) -> None:
    """Apply dimension changes and carry new names and countries into both rollups.

    Only rollup rows of cities that are new or show another name or country are recomputed.
    They are noted before the dimension changes, so a run that repeats a stopped one, or any
    later change of the warehouse, still brings them in line.
    """
    settle(wh)
    shown = ["city_id", "city_name", "country"]
    before = wh.read_dim()
    after = keyed_writes.dim_upsert(before, feed)
    changed = after.select(*shown).join(before.select(*shown), shown, "left_anti")
    wh.pending.note(wh.facts.read().join(changed, "city_id", "left_semi"), facts_changed=False)
    wh.dim.write_version(after)
    publish(wh)


def refresh_gold_months(wh: Warehouse, touched: DataFrame) -> None:
    """Recompute only the monthly rollup rows of the touched (city_id, month) pairs."""
    wh.gold_monthly.recover()
    touched = touched.select("city_id", MONTH).distinct()
    months = wh.gold_monthly.parts_of(touched)
    if not months:
        return
    fact_parts = wh.facts.parts_of(touched.withColumn(BUCKET, wh.facts.bucket_of("city_id")))
    facts = (wh.facts.read(fact_parts)
             .join(touched, ["city_id", MONTH], "left_semi")
             .select(*FACT_SCHEMA.fieldNames()))
    fresh = analytics.gold_monthly_city(facts, wh.read_dim())
    kept = wh.gold_monthly.read(months).join(touched, ["city_id", MONTH], "left_anti")
    wh.gold_monthly.replace_partitions(
        kept.unionByName(fresh.select(*GOLD_MONTHLY_COLUMNS)), months)


# Loading batches ------------------------------------------------------------------

@dataclass
class LoadResult:
    rows: int
    refusal: str | None
    touched: DataFrame | None


def load_batch(wh: Warehouse, rows: DataFrame, batch_id: int,
               loaded_at: dt.datetime | None = None, note: bool = False) -> LoadResult:
    """Load one batch (batch rows with ``batch_id``) into the facts, or refuse it.

    Keys and dates are checked before anything is written; a refused batch
    leaves the facts unchanged.  A loaded row replaces the stored one whatever batch
    that came from.  With ``note`` the city-months it touches are noted first, for
    :func:`publish`.  Returns the batch row count when loaded.
    """
    rows = rows.filter(F.col("batch_id") == F.lit(batch_id))
    gate = keyed_writes.batch_refusals(rows).first()
    if gate is None:
        return LoadResult(0, None, None)
    if gate["refusal"] is not None:
        return LoadResult(0, gate["refusal"], None)
    typed = keyed_writes.typed_rows(rows)
    touched = typed.select("city_id", F.trunc("observed_date", "month").alias(MONTH)).distinct()
    if note:
        wh.pending.note(touched, facts_changed=True)
    wh.facts.write_rows(typed, loaded_at or utc_now())
    return LoadResult(rows.count(), None, touched)


def accepted_rows(landed: DataFrame, gate: DataFrame) -> DataFrame:
    """Per key, the row of the greatest batch that the gate applies, with its ``source_batch``."""
    accepted = keyed_writes.typed_rows(
        landed.join(gate.filter("applied").select("batch_id"), "batch_id", "left_semi"))
    return keyed_writes.latest_rows_per_key(accepted).withColumnRenamed("batch_id", SOURCE_BATCH)


def apply_landed_batches(wh: Warehouse, landed: DataFrame, expected: int | None = 10,
                         loaded_at: dt.datetime | None = None,
                         fail_after_stage: bool = False) -> DataFrame:
    """Apply every complete batch in ``landed`` through the gate, as if in batch order.

    Returns the per-batch gate (verdict, refusal, applied), computed once.
    Accepted batches are reduced to the latest row per key in one aggregation and
    merged with latest-batch-wins, so any grouping of batches gives the same facts.
    """
    gate = keyed_writes.batch_gate(landed, expected).cache()
    wh.facts.write_rows(accepted_rows(landed, gate), loaded_at or utc_now(), latest_wins=True,
                        fail_after_stage=fail_after_stage)
    return gate


def changed_months(wh: Warehouse, incoming: DataFrame) -> DataFrame:
    """City-months in which ``incoming`` (rows of :func:`accepted_rows`) will change a stored value."""
    spec = wh.facts.spec
    months = incoming.select(F.trunc(spec.date, "month").alias(MONTH)).distinct()
    stored = wh.facts.read().join(F.broadcast(months), MONTH, "left_semi").select(
        *spec.key, F.struct(*spec.measures).alias("old"), F.col(SOURCE_BATCH).alias("old_batch"))
    new = incoming.select(*spec.key, SOURCE_BATCH, F.struct(*spec.measures).alias("new"))
    wins = F.coalesce(F.col("old_batch") <= F.col(SOURCE_BATCH), F.lit(True))
    return (new.join(stored, list(spec.key), "left").filter(wins & ~F.col("new").eqNullSafe(F.col("old")))
            .select("city_id", F.trunc(spec.date, "month").alias(MONTH)))


def publish_day(wh: Warehouse, landed: DataFrame, day: dt.date, expected: int | None = 10) -> None:
    """Load all batches that landed on ``day`` (UTC) and publish what they change.

    A batch counts with all its rows, whenever they landed.  Each gets a quality report as a JSON
    file and a run log row; blocked or refused ones change nothing.  If the load raises an
    error, its batches are logged as failed and the error goes on.
    """
    settle(wh)
    started = utc_now()
    # The session's own time zone plays no part: a UTC day has fixed bounds in microseconds.
    first = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    arrived = F.unix_micros(F.col("landed_at").cast("timestamp"))
    ids = landed.filter((arrived >= first) & (arrived < first + 86_400_000_000)).select("batch_id").distinct()
    batches = landed.join(ids, "batch_id", "left_semi").persist()
    kept = [batches]
    try:
        if batches.isEmpty():
            return
        reports = quality.quality_report_json(batches, f"{started:%Y-%m-%dT%H:%M:%S}+00:00", expected)
        quality.write_report_files(reports, wh.reports)
        gate = keyed_writes.batch_gate(batches, expected).persist()
        incoming = accepted_rows(batches, gate).persist()
        kept += [gate, incoming]
        wh.pending.note(changed_months(wh, incoming), facts_changed=True)
        wh.facts.write_rows(incoming, started, latest_wins=True)
        publish(wh)
        log_gated_batches(wh, gate, started, batch_windows(batches))
    except Exception as exc:
        log_failed_batches(wh, batches, started, exc)
        raise
    finally:
        for table in kept:
            table.unpersist()


def load_backfill(wh: Warehouse, attempts: DataFrame) -> DataFrame:
    """Load the answers to many requests, each judged and applied or refused on its own.

    A key answered by several applied requests takes the newest answer (ties: the greatest
    request id).  Both rollups are rebuilt.  Returns the stored list of requests that loaded
    nothing, with the reason.
    """
    wh.recover()
    dim = wh.read_dim()
    # Attempts are resolved and parsed once and stored; loading and reporting both read that.
    stored = f"{wh.root}/backfill/{uuid.uuid4().hex}"
    responses.check_outcomes(responses.fetch_outcomes(attempts), dim).drop("body").write.parquet(f"{stored}/outcomes")
    outcomes = wh.spark.read.parquet(f"{stored}/outcomes")
    responses.flatten_checked(outcomes, dim, ("answered_at",)).write.parquet(f"{stored}/rows")
    rows = wh.spark.read.parquet(f"{stored}/rows")
    gate = keyed_writes.batch_gate(rows, None, batch="request_id")
    accepted = keyed_writes.typed_rows(rows.join(
        gate.filter("applied").select("request_id"), "request_id", "left_semi"))
    answer = F.struct("answered_at", "request_id")
    wh.facts.write_rows(
        keyed_writes.latest_rows_per_key(accepted.withColumn("answer", answer), batch="answer"),
        utc_now())
    rebuild_gold(wh)

    failed = responses.failures(outcomes).select("request_id", "failure")
    reason = (F.when(F.col("failure").isNotNull(), F.col("failure"))
              .when(F.col("applied").isNull(), F.lit("no rows"))
              .when(~F.col("passed"), F.col("message"))
              .otherwise(F.col("refusal")))
    wh.backfill_failures.write_version(
        attempts.select("request_id", "city_id").distinct()
        .join(failed, "request_id", "left").join(gate, "request_id", "left")
        .select("request_id", "city_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull()))
    return wh.backfill_failures.read()


def log_gated_batches(wh: Warehouse, gate: DataFrame, started_at: dt.datetime,
                      windows: DataFrame | None = None) -> None:
    """Append one run log row per gated batch (replayed batches add nothing)."""
    finished = utc_now()
    status = F.when(F.col("applied"), F.lit("succeeded")).otherwise(F.lit("failed"))
    message = (F.when(~F.col("passed"), F.col("message"))
               .when(F.col("refusal").isNotNull(), F.col("refusal"))
               .otherwise(F.lit("ok")))
    rows = gate.select(
        run_id_column().alias("run_id"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("date").alias("target_start"),
        F.lit(None).cast("date").alias("target_end"),
        F.when(F.col("applied"), F.col("row_count")).otherwise(F.lit(0)).cast("long")
        .alias("rows_loaded"),
        status.alias("status"),
        F.col("passed").alias("quality_passed"),
        F.substring(message, 1, MESSAGE_LIMIT).alias("message"),
        F.col("batch_id").cast("long"),
    )
    if windows is not None:
        rows = rows.drop("target_start", "target_end").join(windows, "batch_id", "left")
    wh.run_log.append(rows.select(*RUN_LOG_SCHEMA.fieldNames()))


def log_failed_batches(wh: Warehouse, landed: DataFrame, started_at: dt.datetime, error: Exception) -> None:
    """Append a failed run for every batch of a load that raised ``error``.

    These runs have ids of their own, so a later successful run of the same batch is logged too.
    """
    attempt = F.concat(F.lit("failed-"), F.col("batch_id").cast("string"), F.lit(f"-{started_at.isoformat()}"))
    wh.run_log.append(landed.select("batch_id").distinct().select(
        F.substring(F.sha2(attempt, 256), 1, 12).alias("run_id"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(utc_now()).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("date").alias("target_start"), F.lit(None).cast("date").alias("target_end"),
        F.lit(0).cast("long").alias("rows_loaded"), F.lit("failed").alias("status"),
        F.lit(None).cast("boolean").alias("quality_passed"),
        F.lit(f"error: {error}"[:MESSAGE_LIMIT]).alias("message"), F.col("batch_id").cast("long")))


def batch_windows(landed: DataFrame) -> DataFrame:
    """Per batch, the span of its valid dates, used as the logged target window."""
    from dayledger.functions.dates import iso_date
    d = iso_date("observed_date")
    return landed.groupBy("batch_id").agg(F.min(d).alias("target_start"),
                                          F.max(d).alias("target_end"))


# CSV history ----------------------------------------------------------------------

def export_history(wh: Warehouse, buckets: int | None = None) -> tuple[str, int]:
    """Export the facts as sorted CSV shards; returns the folder and the fact count."""
    return csv_history.export_facts(wh.read_facts(), wh.exports, buckets=buckets)


def restore_history(wh: Warehouse, lines: DataFrame,
                    loaded_at: dt.datetime | None = None) -> int:
    """Upsert restorable history lines into the facts; returns the fact count (0 if none)."""
    rows = csv_history.restorable_rows(lines)
    if not wh.facts.write_rows(rows, loaded_at or utc_now(), latest_wins=False):
        return 0
    return wh.read_facts().count()


def restore_history_files(wh: Warehouse, folder: str) -> int:
    """Restore an exported CSV folder; a missing folder changes nothing and returns 0."""
    if not fs.exists(wh.spark, folder):
        return 0
    return restore_history(wh, csv_history.read_export_lines(wh.spark, folder))


# The daily gated load -------------------------------------------------------------

def gated_load(wh: Warehouse, attempts: DataFrame, start: dt.date, end: dt.date,
               batch_id: int | None = None, checked_at: str | None = None) -> dict:
    """Run one load for the window ``start..end`` from the fetched responses.

    Flattens the usable payloads into a batch, lands it as JSON lines, validates
    it from the landing zone, writes the report, and only when no blocking check
    fails and the keys are loadable upserts it, rebuilds gold and exports the
    facts.  One run log row is appended whatever happens, including errors.
    """
    spark = wh.spark
    run_id = uuid.uuid4().hex[:12]
    started = utc_now()
    # Microseconds keep the landing folders of loads in the same second apart.
    batch_id = batch_id if batch_id is not None else int(started.strftime("%y%m%d%H%M%S%f"))
    status, rows_loaded, passed, message = "failed", 0, None, ""
    try:
        settle(wh)
        window = attempts.filter((F.col("window_start") == F.lit(start))
                                 & (F.col("window_end") == F.lit(end)))
        dim = wh.read_dim()
        outcomes = responses.check_outcomes(responses.fetch_outcomes(window), dim).persist()
        batch = responses.flatten_checked(outcomes, dim).withColumn("batch_id", F.lit(batch_id).cast("long"))
        failures = responses.failures(outcomes)
        bronze.land_batches(batch, wh.bronze)
        landed = bronze.read_bronze(spark, wh.bronze, batch_id)
        expected = dim.count()
        ids = spark.createDataFrame([(batch_id,)], "batch_id bigint")
        checked_at = checked_at or dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
        doc = quality.quality_report_json(landed, checked_at, expected, batches=ids)
        quality.write_report_files(doc, wh.reports)
        verdict = quality.quality_verdict(landed, expected, batches=ids).first()
        passed = bool(verdict["passed"])
        if not passed:
            message = verdict["message"]
        else:
            result = load_batch(wh, landed, batch_id, note=True)
            if result.refusal is not None:
                message = result.refusal
            else:
                rows_loaded = result.rows
                publish(wh)
                status = "succeeded"
                first = failures.orderBy("city_id", "request_id").limit(
                    MESSAGE_LIMIT // 2).select("failure").collect()
                message = "; ".join(r["failure"] for r in first) or "ok"
    except Exception as exc:
        message = f"error: {exc}"
        _log_run(wh, run_id, started, start, end, 0, "failed", passed, message, batch_id)
        raise
    _log_run(wh, run_id, started, start, end, rows_loaded, status, passed, message, batch_id)
    return {"run_id": run_id, "status": status, "rows_loaded": rows_loaded,
            "quality_passed": passed, "message": message[:MESSAGE_LIMIT]}


def _log_run(wh: Warehouse, run_id: str, started: dt.datetime, start: dt.date, end: dt.date,
             rows: int, status: str, passed: bool | None, message: str, batch_id: int) -> None:
    row = [(run_id, started, utc_now(), start, end, rows, status, passed,
            message[:MESSAGE_LIMIT], batch_id)]
    wh.run_log.append(wh.spark.createDataFrame(row, RUN_LOG_SCHEMA))
