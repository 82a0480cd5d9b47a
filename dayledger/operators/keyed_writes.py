"""Keyed writes: constraint checks, whole-row upserts and the dimension upsert.

These are pure DataFrame transformations.  The storage side (which files change
and in what order) lives in ``dayledger.sources.store``.

Applying many batches "in batch order" never needs a sequential loop: whether a
batch is accepted depends only on its own rows, and an accepted batch replaces
whole rows by key, so the final table is, per key, the row of the greatest
accepted batch that holds the key, or the stored row when none does.  That is
one grouped aggregation, partial on the map side, whatever the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.dates import iso_date
from dayledger.operators import quality
from dayledger.operators.quality import BATCH
from dayledger.spec import MESSAGE_LIMIT, WEATHER, TableSpec

DIM_ATTRIBUTES = ("city_name", "country", "latitude", "longitude")


def _row_reason(spec: TableSpec) -> Column:
    entity, date = spec.key
    return (
        F.when(F.col(entity).isNull(), F.lit("null_key"))
        .when(iso_date(date).isNull(), F.lit("invalid_date"))
    )


def constraint_violations(landed: DataFrame, spec: TableSpec = WEATHER,
                          batch: str = BATCH) -> DataFrame:
    """Landed rows that would break the fact table's constraints, counted per reason.

    A row breaks ``null_key`` (no entity), else ``invalid_date`` (not a strict
    yyyy-MM-dd calendar date), else ``repeated_key`` when its key occurs on more
    than one valid row of its batch.  A valid date has exactly one spelling, so
    grouping by the raw date text groups by the parsed date as well.
    """
    entity, date = spec.key
    grouped = (
        landed.select(batch, entity, date).repartition(quality.task_count(landed), batch, entity, date)
        .groupBy(batch, entity, date).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_reason", _row_reason(spec))
    )
    reason = F.coalesce(F.col("_reason"), F.when(F.col("rows") > 1, F.lit("repeated_key")))
    return (
        grouped.select(batch, entity, date, reason.alias("reason"), "rows")
        .filter(F.col("reason").isNotNull())
    )


def _refusal(spec: TableSpec) -> Column:
    text = F.concat_ws(
        "; ",
        F.when(F.col("null_key_rows") > 0, F.lit(f"refused: null {spec.entity}")),
        F.when(F.col("bad_date_rows") > 0, F.lit(f"refused: invalid {spec.date}")),
        F.when(F.col("repeated_keys") > 0,
               F.lit(f"refused: repeated ({spec.entity}, {spec.date}) key")),
    )
    return F.when(F.length(text) > 0, text)


def batch_refusals(landed: DataFrame, spec: TableSpec = WEATHER,
                   batch: str = BATCH) -> DataFrame:
    """One row per batch with ``refusal``: null when the batch can be loaded, else why not."""
    counts = quality.batch_counts(landed, spec, batch)
    return counts.select(batch, _refusal(spec).alias("refusal"))


def batch_gate(landed: DataFrame, expected: int | None = 10, spec: TableSpec = WEATHER,
               batch: str = BATCH) -> DataFrame:
    """Per batch: the quality verdict, the constraint refusal and whether it is applied.

    Checks and constraints come out of the same aggregation, one pass over the rows.
    """
    return quality.batch_verdicts(landed, expected, spec, batch).select(
        batch, *quality.VERDICT, _refusal(spec).alias("refusal"),
    ).withColumn("applied", F.col("passed") & F.col("refusal").isNull())


def typed_rows(landed: DataFrame, spec: TableSpec = WEATHER) -> DataFrame:
    """Batch rows in fact-table types: the date parsed, measures as they are."""
    return landed.withColumn(spec.date, iso_date(spec.date))


def latest_rows_per_key(rows: DataFrame, spec: TableSpec = WEATHER,
                        batch: str = BATCH) -> DataFrame:
    """Per key, the row of the greatest batch (rows carry typed keys and measures).

    Keys are unique within a batch.  One value per measure, not a struct of all, lets Spark
    aggregate in a hash table instead of sorting.
    """
    latest = [F.max_by(m, batch).alias(m) for m in spec.measures]
    return rows.groupBy(*spec.key).agg(F.max(batch).alias(batch), *latest)


def replace_rows(stored: DataFrame, incoming: DataFrame, spec: TableSpec = WEATHER) -> DataFrame:
    """Replace whole stored rows by key with ``incoming`` (unique keys); keep other keys."""
    cols = list(spec.fact_columns)
    kept = stored.select(*cols).join(incoming.select(*spec.key), list(spec.key), "left_anti")
    return kept.unionByName(incoming.select(*cols))


def apply_batches(stored: DataFrame, landed: DataFrame, expected: int | None = 10,
                  spec: TableSpec = WEATHER, batch: str = BATCH) -> DataFrame:
    """The fact table after applying every gated batch of ``landed`` in batch order."""
    gate = batch_gate(landed, expected, spec, batch).filter("applied").select(batch)
    accepted = typed_rows(landed.join(gate, batch, "left_semi"), spec)
    winners = latest_rows_per_key(accepted, spec, batch)
    return replace_rows(stored, winners, spec)


def withheld_observations(landed: DataFrame, facts: DataFrame, spec: TableSpec = WEATHER,
                          batch: str = BATCH) -> DataFrame:
    """Keys that landed only in batches that were not applied, and that the facts lack.

    ``batches`` counts the withheld batches that hold the key and ``last_batch`` is the newest
    of them.  Rows without an entity or a valid date have no key and are left out.
    """
    gate = batch_gate(landed, None, spec, batch).select(batch, "applied")
    keys = (typed_rows(landed.select(batch, *spec.key), spec)
            .dropna(subset=list(spec.key))
            .repartition(quality.task_count(landed), batch, *spec.key).distinct())
    return (
        keys.join(gate, batch).groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("batches"), F.max(batch).alias("last_batch"),
             F.max("applied").alias("_applied"))
        .filter(~F.col("_applied")).drop("_applied")
        .join(facts.select(*spec.key), list(spec.key), "left_anti")
    )


def fact_upsert(stored: DataFrame, landed: DataFrame, batch_id: int,
                spec: TableSpec = WEATHER, batch: str = BATCH) -> DataFrame:
    """The facts after loading one batch, or unchanged when the batch is refused.

    No quality check runs here; only the key and date constraints can refuse.
    The decision is a one-row flag joined in, so nothing is collected.
    """
    rows = landed.filter(F.col(batch) == F.lit(batch_id))
    ok = (
        batch_refusals(rows, spec, batch).filter(F.col("refusal").isNull()).select(batch)
    )
    incoming = typed_rows(rows.join(ok, batch, "left_semi"), spec)
    return replace_rows(stored, incoming, spec)


def batch_change_set(stored: DataFrame, landed: DataFrame, batch_id: int,
                     spec: TableSpec = WEATHER, batch: str = BATCH) -> DataFrame:
    """Per key of an acceptable batch: 'insert', 'update' or 'same' against the stored rows."""
    rows = landed.filter(F.col(batch) == F.lit(batch_id))
    ok = batch_refusals(rows, spec, batch).filter(F.col("refusal").isNull()).select(batch)
    incoming = typed_rows(rows.join(ok, batch, "left_semi"), spec).select(*spec.fact_columns)
    old = stored.select(*spec.key, *[F.col(m).alias(f"_old_{m}") for m in spec.measures],
                        F.lit(True).alias("_found"))
    joined = incoming.join(old, list(spec.key), "left")
    # NaN equals NaN and null equals null; null differs from any number.
    differs = F.lit(False)
    for m in spec.measures:
        a, b = F.col(m), F.col(f"_old_{m}")
        differs = differs | ~a.eqNullSafe(b)
    change = (
        F.when(F.col("_found").isNull(), F.lit("insert"))
        .when(differs, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return joined.select(*spec.key, change.alias("change"))


def city_feed_rejects(feed: DataFrame) -> DataFrame:
    """Dimension changes refused for a missing required value, with the first such column."""
    required = ("city_id", *DIM_ATTRIBUTES)
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    return (
        feed.select("feed_seq", "city_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def dim_upsert(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the valid feed: per city id the highest ``feed_seq`` wins; nothing is deleted."""
    valid = feed.dropna(subset=["city_id", *DIM_ATTRIBUTES])
    latest = (
        valid.groupBy("city_id")
        .agg(F.max_by(F.struct(*DIM_ATTRIBUTES), F.col("feed_seq")).alias("_w"))
        .select("city_id", *[F.col("_w." + a).alias(a) for a in DIM_ATTRIBUTES])
    )
    kept = dim.select("city_id", *DIM_ATTRIBUTES).join(latest.select("city_id"), "city_id",
                                                       "left_anti")
    return kept.unionByName(latest)


def run_log_rows(landed: DataFrame, runs: DataFrame, expected: int | None = 10,
                 spec: TableSpec = WEATHER, batch: str = BATCH) -> DataFrame:
    """The audit row of every landed batch not yet logged as finished."""
    finished = runs.filter(F.col("finished_at").isNotNull() & F.col(batch).isNotNull()) \
        .select(batch).distinct()
    pending = landed.join(finished, batch, "left_anti")
    gate = batch_gate(pending, expected, spec, batch)
    status = F.when(F.col("applied"), F.lit("succeeded")).otherwise(F.lit("failed"))
    rows_loaded = F.when(F.col("applied"), F.col("row_count")).otherwise(F.lit(0)).cast("long")
    message = (
        F.when(~F.col("passed"), F.col("message"))
        .when(F.col("refusal").isNotNull(), F.col("refusal"))
        .otherwise(F.lit("ok"))
    )
    return gate.select(
        batch,
        status.alias("status"),
        F.col("passed").alias("quality_passed"),
        rows_loaded.alias("rows_loaded"),
        F.substring(message, 1, MESSAGE_LIMIT).alias("message"),
    )
