"""The status report: warehouse counts, the newest runs and the data of both charts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dayledger.operators import analytics, runs


def refresh_report(facts: DataFrame, dim: DataFrame, run_log: DataFrame, out: str) -> DataFrame:
    """Write the four report datasets as JSON under ``out``; return (section, rows, path)."""
    sections = {
        "warehouse_status": analytics.warehouse_status(facts, dim),
        "recent_runs": runs.recent_runs(run_log),
        "diurnal_ranking": analytics.diurnal_ranking(facts, dim),
        "monthly_series": analytics.monthly_series(facts, dim),
    }
    rows = []
    for name, df in sections.items():
        path = f"{out}/{name}"
        df.write.option("ignoreNullFields", "false").json(path)
        rows.append((name, df.sparkSession.read.json(path).count(), path))
    return facts.sparkSession.createDataFrame(rows, "section string, rows bigint, path string")
