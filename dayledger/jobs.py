"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Tables are read as ``<folder>/<name>.parquet``.  Jobs with parameters expose
them as keyword arguments; the defaults describe a daily run on
``DEFAULT_TODAY`` over the whole stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators import analytics, keyed_writes, quality, runs
from dayledger.operators.crosscheck import crosscheck
from dayledger.operators.fill import second_source_fill
from dayledger.operators.heat import heat_waves
from dayledger.operators.repair import mended_batches, repaired_rows, unknown_ids, with_match
from dayledger.operators.versions import fact_versions
from dayledger.plans.report import refresh_report
from dayledger.plans.warehouse import (
    Warehouse, apply_landed_batches, batch_windows, change_dimension, export_history, gated_load,
    load_backfill, load_batch, log_gated_batches, publish_day, rebuild_gold, refresh_gold_months,
    refresh_gold_summary, restore_history, restore_history_files, run_id_column, utc_now,
)
from dayledger.session import new_work_dir, read_table
from dayledger.sources import csv_history, requests, responses
from dayledger.sources.bronze import land_batches, read_bronze
from dayledger.sources.store import RunLog, TableFolder
from dayledger.spec import (
    DEFAULT_ENDPOINT, DEFAULT_EXPECTED_CITIES, RUN_LOG_SCHEMA, WEATHER,
)
from dayledger.streaming.ingest import (
    incremental_ingest, publish_batches, restart_after_stop, run_incremental_ingest, stream_paths,
)
from dayledger.streaming.quality_reports import streaming_quality_reports
from dayledger.streaming.responses import streaming_response_landing

# The day a scheduled run treats as today, and the stored history's first day.
DEFAULT_TODAY = dt.date(2026, 11, 28)
HISTORY_START = dt.date(2023, 1, 1)
# Timestamp text written into quality report documents by default.
DEFAULT_CHECKED_AT = "2026-11-28T15:25:45+00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _history_end(today: dt.date) -> dt.date:
    return today - dt.timedelta(days=6)


# Analytics over facts and cities ------------------------------------------------

def fact_with_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fact_with_dim(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def gold_monthly_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gold_monthly_city(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def gold_city_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gold_city_summary(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def latest_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_date(_t(spark, folder, "facts"))


def freshness_days_job(spark: SparkSession, folder: str, today: dt.date = DEFAULT_TODAY
                       ) -> DataFrame:
    return analytics.freshness_days(_t(spark, folder, "facts"), today)


def warehouse_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.warehouse_status(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def city_freshness_job(spark: SparkSession, folder: str, today: dt.date = DEFAULT_TODAY
                       ) -> DataFrame:
    return analytics.city_freshness(_t(spark, folder, "facts"), _t(spark, folder, "cities"), today)


def diurnal_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.diurnal_ranking(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def monthly_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_series(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def missing_dates_job(spark: SparkSession, folder: str, start: dt.date = HISTORY_START,
                      end: dt.date | None = None) -> DataFrame:
    end = end or _history_end(DEFAULT_TODAY)
    return analytics.missing_dates(_t(spark, folder, "facts"), _t(spark, folder, "cities"),
                                   start, end)


def gap_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gap_runs(_t(spark, folder, "facts"))


def gap_backfill_requests_job(spark: SparkSession, folder: str, start: dt.date = HISTORY_START,
                              end: dt.date | None = None, endpoint: str = DEFAULT_ENDPOINT
                              ) -> DataFrame:
    end = end or _history_end(DEFAULT_TODAY)
    return requests.gap_backfill_requests(_t(spark, folder, "facts"),
                                          _t(spark, folder, "cities"), start, end, endpoint)


def fact_dim_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fact_dim_coverage(_t(spark, folder, "facts"), _t(spark, folder, "cities"))


def anomaly_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.anomaly_baseline(_t(spark, folder, "facts"))


def anomaly_flags_job(spark: SparkSession, folder: str, z0: float = 4.0, min_n: int = 30
                      ) -> DataFrame:
    return analytics.anomaly_flags(_t(spark, folder, "landed_rows"), _t(spark, folder, "facts"),
                                   z0, min_n)


def landed_key_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.landed_key_cardinality(_t(spark, folder, "landed_rows"))


def corrections_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.corrections_history(_t(spark, folder, "landed_rows"))


# Run log -------------------------------------------------------------------------

def recent_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.recent_runs(_t(spark, folder, "runs"))


def unfinished_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.unfinished_runs(_t(spark, folder, "runs"))


def out_of_window_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.out_of_window_rows(_t(spark, folder, "landed_rows"), _t(spark, folder, "runs"))


# Quality gate --------------------------------------------------------------------

def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "landed_rows")


def check_not_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(_landed(spark, folder), "not_empty")


def check_unique_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(_landed(spark, folder), "unique_city_date")


def check_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(_landed(spark, folder), "range_")


def check_null_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(_landed(spark, folder), "nulls_")


def check_column_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(_landed(spark, folder), "max_not_below_min")


def check_completeness_job(spark: SparkSession, folder: str,
                           expected: int = DEFAULT_EXPECTED_CITIES) -> DataFrame:
    return quality.single_check(_landed(spark, folder), "completeness_cities", expected)


def quality_report_job(spark: SparkSession, folder: str,
                       expected: int | None = DEFAULT_EXPECTED_CITIES) -> DataFrame:
    return quality.quality_report(_landed(spark, folder), expected)


def quality_verdict_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_verdict(_landed(spark, folder), DEFAULT_EXPECTED_CITIES)


def quality_report_json_job(spark: SparkSession, folder: str,
                            checked_at: str = DEFAULT_CHECKED_AT) -> DataFrame:
    """Write one JSON report document per batch and read the documents back."""
    out = new_work_dir(spark, "quality-reports")
    docs = quality.quality_report_json(_landed(spark, folder), checked_at,
                                       DEFAULT_EXPECTED_CITIES)
    quality.write_quality_reports(docs, out)
    return spark.read.schema("batch_id bigint, report string").parquet(out)


def failing_rows_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.failing_rows_detail(_landed(spark, folder))


def constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_writes.constraint_violations(_landed(spark, folder))


# Dimension and keyed writes -------------------------------------------------------

def dim_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed and store the result as a new version of the dimension."""
    table = TableFolder(spark, new_work_dir(spark, "dim-city"))
    table.write_version(_t(spark, folder, "cities"))
    table.write_version(keyed_writes.dim_upsert(table.read(), _t(spark, folder, "city_feed")))
    return table.read()


def city_feed_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_writes.city_feed_rejects(_t(spark, folder, "city_feed"))


def default_batch(spark: SparkSession, folder: str) -> int:
    """The newest landed batch: the one a daily run loads next."""
    return int(_landed(spark, folder).agg(F.max("batch_id")).first()[0])


def batch_change_set_job(spark: SparkSession, folder: str, batch_id: int | None = None
                         ) -> DataFrame:
    b = default_batch(spark, folder) if batch_id is None else batch_id
    return keyed_writes.batch_change_set(_t(spark, folder, "facts"), _landed(spark, folder), b)


# Sources --------------------------------------------------------------------------

def request_plan_job(spark: SparkSession, folder: str, today: dt.date = DEFAULT_TODAY,
                     days: int = 1, end: dt.date | None = None, start: dt.date | None = None,
                     endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    return requests.request_plan(_t(spark, folder, "cities"), today, days, end, start, endpoint)


def fetch_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.fetch_responses(_t(spark, folder, "fetch_attempts"),
                                     _t(spark, folder, "cities"))


def payload_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.payload_check(_t(spark, folder, "fetch_attempts"),
                                   _t(spark, folder, "cities"))


def payload_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.payload_flatten(_t(spark, folder, "fetch_attempts"),
                                     _t(spark, folder, "cities"))


def ingest_isolate_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.ingest_failures(_t(spark, folder, "fetch_attempts"),
                                     _t(spark, folder, "cities"))


def fetch_retry_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.fetch_retry_summary(_t(spark, folder, "fetch_attempts"))


def archive_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_history.archive_line_rejects(_t(spark, folder, "archive_lines"))


# Warehouse jobs: each builds its own warehouse under a fresh folder of the
# session's checkpoint root, seeded from the input tables, and reads the result
# back from storage.

def _warehouse(spark: SparkSession, folder: str, name: str, with_facts: bool = True):

    root = new_work_dir(spark, name)
    facts = _t(spark, folder, "facts") if with_facts else None
    return Warehouse.create(spark, root, _t(spark, folder, "cities"), facts)


def _fact_output(df: DataFrame) -> DataFrame:
    return df.select(*WEATHER.fact_columns)


def gold_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    return rebuild_gold(_warehouse(spark, folder, "gold-rebuild"))


def fact_upsert_job(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    b = default_batch(spark, folder) if batch_id is None else batch_id
    wh = _warehouse(spark, folder, "fact-upsert")
    load_batch(wh, _landed(spark, folder), b)
    return _fact_output(wh.read_facts())


def gold_incremental_refresh_job(spark: SparkSession, folder: str, batch_id: int | None = None
                                 ) -> DataFrame:
    b = default_batch(spark, folder) if batch_id is None else batch_id
    wh = _warehouse(spark, folder, "gold-refresh")
    rebuild_gold(wh)
    result = load_batch(wh, _landed(spark, folder), b)
    if result.touched is not None:
        refresh_gold_months(wh, result.touched)
    return wh.read_gold_monthly()


def gold_summary_refresh_job(spark: SparkSession, folder: str, batch_id: int | None = None
                             ) -> DataFrame:
    """Load one batch and refresh the summary of the cities it touched."""
    b = default_batch(spark, folder) if batch_id is None else batch_id
    wh = _warehouse(spark, folder, "summary-refresh")
    rebuild_gold(wh)
    result = load_batch(wh, _landed(spark, folder), b)
    if result.touched is not None:
        refresh_gold_summary(wh, result.touched)
    return wh.gold_summary.read()


def dimension_change_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the dimension changes and carry them into the stored rollups."""
    wh = _warehouse(spark, folder, "dimension-change")
    rebuild_gold(wh)
    change_dimension(wh, _t(spark, folder, "city_feed"))
    return wh.read_gold_monthly()


def existing_warehouse_run_job(spark: SparkSession, folder: str, start: dt.date | None = None,
                               end: dt.date | None = None) -> DataFrame:
    """Change one stored warehouse step by step: dimension, history, source load, landed batches."""
    attempts = _t(spark, folder, "fetch_attempts")
    if start is None or end is None:
        start, end = _busiest_window(attempts)
    root = _warehouse(spark, folder, "existing").root
    rebuild_gold(Warehouse(spark, root))
    change_dimension(Warehouse(spark, root), _t(spark, folder, "city_feed"))
    wh = Warehouse(spark, root)
    restore_history(wh, _t(spark, folder, "archive_lines"))
    rebuild_gold(wh)
    gated_load(wh, attempts, start, end, checked_at=DEFAULT_CHECKED_AT)
    watched, checkpoint = stream_paths(root)
    publish_batches(_landed(spark, folder), watched)
    run_incremental_ingest(wh, watched, checkpoint, DEFAULT_EXPECTED_CITIES, refresh_gold=True)
    export_history(wh)
    return wh.read_gold_monthly()


def facts_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    out, _ = csv_history.export_facts(_t(spark, folder, "facts"), new_work_dir(spark, "csv-export"))
    return read_export(spark, out)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The facts in an export, by the names in its headers."""
    back = spark.read.option("header", "true").option("escape", '"').csv(folder)
    return back.select(
        "city_id", F.to_date("observed_date", "yyyy-MM-dd").alias("observed_date"),
        *[F.col(m).cast("double").alias(m) for m in WEATHER.measures])


def facts_csv_restore_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "csv-restore")
    restore_history(wh, _t(spark, folder, "archive_lines"))
    return _fact_output(wh.read_facts())


def history_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facts as CSV, restore the files into an empty warehouse, read it back."""
    root = new_work_dir(spark, "history")
    out, _ = csv_history.export_facts(_t(spark, folder, "facts"), f"{root}/exports")
    empty = Warehouse.create(spark, f"{root}/restored", _t(spark, folder, "cities"))
    restore_history_files(empty, out)
    return _fact_output(empty.read_facts())


def bronze_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "bronze")
    land_batches(_landed(spark, folder), root)
    return read_bronze(spark, root)


def run_log_append_job(spark: SparkSession, folder: str) -> DataFrame:
    log_store = RunLog(spark, new_work_dir(spark, "run-log"))
    runs_table = _t(spark, folder, "runs")
    log_store.append(runs_table.select(*RUN_LOG_SCHEMA.fieldNames()))
    rows = keyed_writes.run_log_rows(_landed(spark, folder), runs_table, DEFAULT_EXPECTED_CITIES)
    now = utc_now()
    log_store.append(rows.select(
        run_id_column().alias("run_id"), F.lit(now).alias("started_at"),
        F.lit(now).alias("finished_at"), F.lit(None).cast("date").alias("target_start"),
        F.lit(None).cast("date").alias("target_end"), "rows_loaded", "status",
        "quality_passed", "message", "batch_id"))
    logged = log_store.read().join(rows.select("batch_id"), "batch_id", "left_semi")
    return logged.filter(F.col("run_id") == run_id_column()).select(
        "batch_id", "status", "quality_passed", "rows_loaded", "message")


def _busiest_window(attempts: DataFrame) -> tuple[dt.date, dt.date]:
    """The request window fetched for the most cities (latest on ties)."""
    top = (attempts.groupBy("window_start", "window_end")
           .agg(F.count_distinct("request_id").alias("n"))
           .orderBy(F.col("n").desc(), F.col("window_end").desc(), F.col("window_start").desc())
           .first())
    return top["window_start"], top["window_end"]


def gated_daily_load_job(spark: SparkSession, folder: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    attempts = _t(spark, folder, "fetch_attempts")
    if start is None or end is None:
        start, end = _busiest_window(attempts)
    wh = _warehouse(spark, folder, "gated-load")
    gated_load(wh, attempts, start, end, checked_at=DEFAULT_CHECKED_AT)
    return _fact_output(wh.read_facts())


def daily_publish_job(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Publish the batches that landed on one day, by default the last; read the export back."""
    landed = _landed(spark, folder)
    if day is None:
        last = landed.agg(F.max(F.unix_micros(F.col("landed_at").cast("timestamp")))).first()[0]
        day = dt.datetime.fromtimestamp(last / 1e6, dt.timezone.utc).date()
    wh = _warehouse(spark, folder, "daily-publish")
    rebuild_gold(wh)
    export_history(wh)
    publish_day(wh, landed, day, DEFAULT_EXPECTED_CITIES)
    return read_export(spark, csv_history.current_export(spark, wh.exports))


def warehouse_rebuild_from_history_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "rebuild", with_facts=False)
    restore_history(wh, _t(spark, folder, "archive_lines"))
    landed = _landed(spark, folder)
    started = utc_now()
    gate = apply_landed_batches(wh, landed, DEFAULT_EXPECTED_CITIES)
    log_gated_batches(wh, gate, started, batch_windows(landed))
    rebuild_gold(wh)
    export_history(wh)
    return _fact_output(wh.read_facts())


def incremental_batch_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = incremental_ingest(spark, new_work_dir(spark, "ingest"), _landed(spark, folder),
                            _t(spark, folder, "facts"), _t(spark, folder, "cities"),
                            DEFAULT_EXPECTED_CITIES)
    return _fact_output(wh.read_facts())


def restart_after_stop_job(spark: SparkSession, folder: str, stop_batch: int | None = None
                           ) -> DataFrame:
    landed = _landed(spark, folder)
    if stop_batch is None:
        stop_batch = int(landed.agg(F.percentile_approx("batch_id", 0.5)).first()[0])
    wh = restart_after_stop(spark, new_work_dir(spark, "restart"), landed,
                            _t(spark, folder, "facts"), _t(spark, folder, "cities"),
                            stop_batch, DEFAULT_EXPECTED_CITIES)
    return _fact_output(wh.read_facts())


def streaming_gold_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = incremental_ingest(spark, new_work_dir(spark, "gold-stream"), _landed(spark, folder),
                            _t(spark, folder, "facts"), _t(spark, folder, "cities"),
                            DEFAULT_EXPECTED_CITIES, refresh_gold=True)
    return wh.read_gold_monthly()


def streaming_quality_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_quality_reports(spark, new_work_dir(spark, "report-stream"),
                                     _landed(spark, folder), DEFAULT_EXPECTED_CITIES)


def streaming_response_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = streaming_response_landing(spark, new_work_dir(spark, "response-stream"),
                                         _t(spark, folder, "fetch_attempts"),
                                         _t(spark, folder, "cities"))
    return rows


def report_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_report(_t(spark, folder, "facts"), _t(spark, folder, "cities"),
                          _t(spark, folder, "runs"), new_work_dir(spark, "report"))


def second_source_crosscheck_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored value that another provider has too, with a verdict on it."""
    return crosscheck(_t(spark, folder, "facts"), _t(spark, folder, "second_source"))


def second_source_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The facts with missing days and measures taken from another provider."""
    return second_source_fill(_t(spark, folder, "facts"), _t(spark, folder, "second_source"))


def heat_waves_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days that were hot for their city and time of year."""
    return heat_waves(_t(spark, folder, "facts"))


def fact_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every observation as a table and read it back."""
    table = TableFolder(spark, new_work_dir(spark, "fact-versions"))
    table.write_version(fact_versions(_t(spark, folder, "facts"), _landed(spark, folder)))
    return table.read()


def city_id_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land batches with mistaken city ids again, in a landing zone of their own; list these ids."""
    landed, cities = _landed(spark, folder), _t(spark, folder, "cities")
    matched = with_match(landed, cities)
    mended = mended_batches(matched).persist()
    try:
        # Once they are counted Spark knows how few they are, and shuffles only their rows.
        mended.count()
        whole = landed.join(mended, "batch_id", "left_semi")
        land_batches(repaired_rows(with_match(whole, cities)), new_work_dir(spark, "repaired-bronze"))
    finally:
        mended.unpersist()
    return unknown_ids(matched)


def withheld_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Observations that only batches kept out of the facts hold."""
    return keyed_writes.withheld_observations(_landed(spark, folder), _t(spark, folder, "facts"))


def backfill_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the answers to all requests into the facts, each request judged on its own."""
    wh = _warehouse(spark, folder, "backfill")
    load_backfill(wh, _t(spark, folder, "fetch_attempts"))
    return _fact_output(wh.read_facts())
