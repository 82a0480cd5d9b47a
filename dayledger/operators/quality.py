"""Batch quality checks: the gate between landed rows and the fact table.

All fourteen checks of every batch come out of one hierarchical aggregation:
rows are first dealt out and combined per (batch, entity, date) key, then per (batch,
entity), then per batch.  The number of tasks follows from the number of rows, so no task's
memory grows with the table.  A batch or an entity that holds a large share of the rows never
lands in one task (only one entity's dates within one batch meet), and no
``count(DISTINCT ...)`` expansion is needed for the uniqueness and completeness
counts: the number of groups at a level *is* the distinct count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.dates import iso_date
from dayledger.functions.numbers import percent_text
from dayledger.spec import WEATHER, TableSpec

BATCH = "batch_id"
# Rows that one task should group by key, about: a few hundred megabytes of memory.
TASK_ROWS = 500_000


def task_count(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to before they are grouped by key: more for more rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def _bound_text(x: float) -> str:
    return repr(float(x))


def _out_of_range(spec: TableSpec, m: str) -> Column:
    low, high = spec.ranges[m]
    c = F.col(m)
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(low)) | (c > F.lit(high)))


def _inverted(spec: TableSpec) -> Column:
    high, low = spec.ordered_pair
    h, lo = F.col(high), F.col(low)
    return (
        h.isNotNull() & lo.isNotNull() & ~F.isnan(h) & ~F.isnan(lo) & (h < lo)
    )


def breaks_value_rule(spec: TableSpec) -> Column:
    """Whether a row has a measure outside its range, or its maximum below its minimum."""
    broken = _inverted(spec)
    for m in spec.measures:
        broken = broken | F.coalesce(_out_of_range(spec, m), F.lit(False))
    return broken


def _flag_count(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def batch_counts(landed: DataFrame, spec: TableSpec = WEATHER, batch: str = BATCH,
                 only: str | None = None) -> DataFrame:
    """One row per batch with every count the checks need.

    With ``only`` one kind of count is right and the others are 0, for a single shuffle of
    partial counts: ``rows`` for those that add up over rows, or ``keys`` or ``entities``.

    Columns: batch, ``n`` (rows), ``dup`` (rows minus distinct keys), ``range_<m>``
    and ``nulls_<m>`` per measure, ``inverted`` and ``seen`` (distinct entities,
    null counting as one value), plus the load constraints: ``null_key_rows``,
    ``bad_date_rows`` (entity present, date not a strict yyyy-MM-dd date) and
    ``repeated_keys`` (valid keys held by more than one row).
    """
    entity, date = spec.key
    per_row = [_flag_count(_out_of_range(spec, m)).alias(f"range_{m}") for m in spec.measures]
    per_row += [_flag_count(F.col(m).isNull()).alias(f"nulls_{m}") for m in spec.measures]
    per_row.append(_flag_count(_inverted(spec)).alias("inverted"))
    summed = [f"range_{m}" for m in spec.measures] + [f"nulls_{m}" for m in spec.measures]
    summed.append("inverted")
    summed += ["null_key_rows", "bad_date_rows", "repeated_keys"]

    if only:
        rest = {"n", "dup", "seen", *summed}
        if only == "rows":
            counts = landed.groupBy(batch).agg(F.count(F.lit(1)).alias("n"), *per_row)
        elif only == "keys":
            counts = (landed.groupBy(batch, entity, date).agg(F.count(F.lit(1)).alias("n"))
                      .groupBy(batch).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("dup")))
        else:
            counts = (landed.groupBy(batch, entity).agg(F.count(F.lit(1)).alias("n"))
                      .groupBy(batch).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("seen")))
        return counts.select("*", *[F.lit(0).cast("long").alias(c) for c in sorted(rest - set(counts.columns))])

    # Level 1: one group per raw (batch, entity, date) key; null is a group value.
    # A valid date has one spelling, so these groups are also the parsed keys.
    # Nearly every row has a key of its own, so counting before a shuffle would only fill the
    # memory of the tasks that read large files.
    tasks = task_count(landed)
    by_key = (landed.select(batch, entity, date, *spec.measures).repartition(tasks, batch, entity, date)
              .groupBy(batch, entity, date).agg(F.count(F.lit(1)).alias("n"), *per_row))
    no_entity = F.col(entity).isNull()
    bad_date = ~no_entity & iso_date(date).isNull()
    by_key = by_key.select(
        "*",
        F.when(no_entity, F.col("n")).otherwise(F.lit(0)).cast("long").alias("null_key_rows"),
        F.when(bad_date, F.col("n")).otherwise(F.lit(0)).cast("long").alias("bad_date_rows"),
        F.when(~no_entity & ~bad_date & (F.col("n") > 1), F.lit(1)).otherwise(F.lit(0))
        .cast("long").alias("repeated_keys"),
    )
    # Level 2: one group per (batch, entity); the groups below are distinct keys.
    by_entity = by_key.repartition(tasks, batch, entity).groupBy(batch, entity).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") - F.lit(1)).alias("dup"),
        *[F.sum(c).alias(c) for c in summed],
    )
    # Level 3: one row per batch; the groups below are distinct entities.
    return by_entity.groupBy(batch).agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("dup").cast("long").alias("dup"),
        *[F.sum(c).cast("long").alias(c) for c in summed],
        F.count(F.lit(1)).cast("long").alias("seen"),
    )


class _Check(NamedTuple):
    """One check as expressions over the columns of :func:`batch_counts`."""

    name: str
    passed: Column
    blocking: bool
    detail: Column
    failing: Column


def _checks(spec: TableSpec, expected: int | None) -> list[_Check]:
    """All checks in report order."""
    n = F.col("n")
    checks = [
        _Check("not_empty", n > 0, True, F.concat(n.cast("string"), F.lit(" rows received")), F.lit(0)),
        _Check(spec.unique_check, F.col("dup") == 0, True,
               F.concat(F.col("dup").cast("string"), F.lit(" " + spec.unique_detail)), F.col("dup")),
    ]
    for m in spec.measures:
        low, high = spec.ranges[m]
        k = F.col(f"range_{m}")
        checks.append(_Check(
            f"range_{m}", k == 0, True,
            F.concat(F.lit(f"expected {_bound_text(low)} to {_bound_text(high)}; "),
                     k.cast("string"), F.lit(" rows outside")),
            k))
    tolerance = f"{spec.null_tolerance:.0%}"
    for m in spec.measures:
        k = F.col(f"nulls_{m}")
        ratio = F.try_divide(k.cast("double"), n.cast("double"))
        checks.append(_Check(
            f"nulls_{m}", F.coalesce(ratio <= F.lit(spec.null_tolerance), F.lit(False)), False,
            F.concat(k.cast("string"), F.lit(" nulls ("), percent_text(ratio),
                     F.lit(f"%), tolerance {tolerance}")),
            k))
    k = F.col("inverted")
    checks.append(_Check(
        spec.order_check, k == 0, True, F.concat(k.cast("string"), F.lit(" " + spec.order_detail)), k))
    if expected is not None:
        seen = F.col("seen")
        checks.append(_Check(
            spec.completeness_check, seen == F.lit(expected), False,
            F.concat(seen.cast("string"), F.lit(f" of {expected} {spec.completeness_noun} present")),
            F.greatest(F.lit(0), F.lit(expected) - seen)))
    return checks


def _results(checks: list[_Check], with_position: bool = True) -> Column:
    """The ordered check results; an empty batch has only the first."""
    results = [
        F.struct(
            *([F.lit(position).cast("int").alias("position")] if with_position else []),
            F.lit(c.name).alias("name"),
            c.passed.alias("passed"),
            F.lit(c.blocking).alias("blocking"),
            c.detail.alias("detail"),
            c.failing.cast("long").alias("failing_rows"),
        )
        for position, c in enumerate(checks, 1)
    ]
    return F.when(F.col("n") > 0, F.array(*results)).otherwise(F.array(results[0]))


def _all_counts(landed: DataFrame, spec: TableSpec, batch: str, batches: DataFrame | None,
                only: str | None = None) -> DataFrame:
    """:func:`batch_counts`, with zeros for those of ``batches`` that hold no rows."""
    counts = batch_counts(landed, spec, batch, only)
    if batches is None:
        return counts
    zero = [c for c in counts.columns if c != batch]
    return batches.select(batch).distinct().join(counts, batch, "left").fillna(0, zero)


def batch_results(landed: DataFrame, expected: int | None = 10, spec: TableSpec = WEATHER,
                  batch: str = BATCH, batches: DataFrame | None = None,
                  only: str | None = None) -> DataFrame:
    """One row per batch: ``row_count`` and ``results``, the ordered check results.

    ``batches`` optionally lists batch ids that must be reported even when they
    hold no rows; an empty batch reports only the ``not_empty`` check.  ``only`` is passed
    to :func:`batch_counts`.
    """
    return _all_counts(landed, spec, batch, batches, only).select(
        batch, F.col("n").alias("row_count"), _results(_checks(spec, expected)).alias("results"))


def quality_report(landed: DataFrame, expected: int | None = 10, spec: TableSpec = WEATHER,
                   batch: str = BATCH, batches: DataFrame | None = None) -> DataFrame:
    """All checks of every batch, one row per (batch, position), in report order."""
    return batch_results(landed, expected, spec, batch, batches).select(
        batch, F.inline("results")
    )


def single_check(landed: DataFrame, name: str, expected: int | None = 10,
                 spec: TableSpec = WEATHER, batch: str = BATCH) -> DataFrame:
    """The results of one named check (or every ``range_``/``nulls_`` check by prefix)."""
    only = {spec.unique_check: "keys", spec.completeness_check: "entities"}.get(name, "rows")
    report = batch_results(landed, expected, spec, batch, only=only).select(batch, F.inline("results"))
    cond = (F.col("name") == name) if not name.endswith("_") else F.col("name").startswith(name)
    return report.filter(cond).select(batch, "name", "passed", "blocking", "detail", "failing_rows")


def _failed(checks: list[_Check], blocking: bool) -> Column:
    """Names of the failed checks of one kind, joined in report order.

    Plain conditions, which Spark compiles: with many small batches, building all results to filter
    them would take most of the time.  An empty batch can only fail the first check.
    """
    return F.concat_ws(", ", *[
        F.when(~c.passed if i == 0 else (F.col("n") > 0) & ~c.passed, F.lit(c.name))
        for i, c in enumerate(checks) if c.blocking == blocking])


def batch_verdicts(landed: DataFrame, expected: int | None = 10, spec: TableSpec = WEATHER,
                   batch: str = BATCH, batches: DataFrame | None = None) -> DataFrame:
    """One verdict per batch, as :func:`quality_verdict` gives it, and all :func:`batch_counts`."""
    checks = _checks(spec, expected)
    passed = F.col("blocked_by") == ""
    return (_all_counts(landed, spec, batch, batches)
            .withColumns({"row_count": F.col("n"), "blocked_by": _failed(checks, True),
                          "warnings": _failed(checks, False)})
            .withColumns({"passed": passed, "message": F.when(passed, F.lit("ok")).otherwise(
                F.concat(F.lit("blocked by "), F.col("blocked_by")))}))


VERDICT = ("row_count", "passed", "blocked_by", "warnings", "message")


def quality_verdict(landed: DataFrame, expected: int | None = 10, spec: TableSpec = WEATHER,
                    batch: str = BATCH, batches: DataFrame | None = None) -> DataFrame:
    """One verdict per batch: passed, failed blocking checks, warnings and the log message."""
    return batch_verdicts(landed, expected, spec, batch, batches).select(batch, *VERDICT)


def quality_report_json(landed: DataFrame, checked_at: str, expected: int | None = 10,
                        spec: TableSpec = WEATHER, batch: str = BATCH,
                        batches: DataFrame | None = None) -> DataFrame:
    """Each batch's report as one JSON document, null fields kept."""
    checks = _checks(spec, expected)
    doc = F.struct(
        F.lit(checked_at).alias("checked_at"),
        F.col("n").alias("row_count"),
        (_failed(checks, True) == "").alias("passed"),
        _results(checks, with_position=False).alias("results"),
    )
    return _all_counts(landed, spec, batch, batches).select(
        batch, F.to_json(doc, {"ignoreNullFields": "false"}).alias("report"))


def write_quality_reports(reports: DataFrame, path: str) -> None:
    """Append the report documents, one row per batch (batch id, JSON text), to ``path``.

    A table of documents keyed by batch rather than a folder per batch: many
    small batches would otherwise cost one file and one listing each.
    """
    reports.write.mode("append").parquet(path)


def write_report_files(reports: DataFrame, path: str, batch: str = BATCH) -> None:
    """Write each batch's report as a JSON file of its own under ``path``, replacing an older one."""
    (reports.select(batch, "report").repartition(batch).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(batch).text(path))


def failing_rows_detail(landed: DataFrame, spec: TableSpec = WEATHER,
                        batch: str = BATCH) -> DataFrame:
    """Every landed row that breaks a blocking rule, with the names of the rules.

    Duplicate keys are found by counting each raw key once per batch and joining
    the repeated ones back with null-safe equality, so every copy is listed.
    """
    entity, date = spec.key
    repeated = (
        landed.groupBy(batch, entity, date).agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(F.col(batch).alias("_b"), F.col(entity).alias("_e"), F.col(date).alias("_d"),
                F.lit(True).alias("_dup"))
    )
    joined = landed.join(
        repeated,
        (landed[batch] == repeated["_b"]) & landed[entity].eqNullSafe(repeated["_e"])
        & landed[date].eqNullSafe(repeated["_d"]),
        "left",
    )
    flags = [F.when(F.col("_dup").isNotNull(), F.lit("duplicate"))]
    flags += [F.when(_out_of_range(spec, m), F.lit(f"range_{m}")) for m in spec.measures]
    flags.append(F.when(_inverted(spec), F.lit(spec.order_check)))
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        joined.select(batch, entity, date, reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )
