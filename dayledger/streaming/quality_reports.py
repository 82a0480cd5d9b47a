"""Quality reports on a stream of landed batches.

Batches arrive through the landing protocol of :mod:`dayledger.streaming.ingest`
(announced as folders of whole batches), so each micro-batch holds whole batches
and a report is never emitted in pieces.  Each micro-batch writes its reports
into its own epoch folder, replacing that folder if the epoch is replayed, and
skips batches an earlier epoch already reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators.quality import quality_report
from dayledger.sources import fs
from dayledger.streaming.ingest import landed_rows, landed_stream, publish_batches, stream_paths

REPORT_SCHEMA = ("batch_id bigint, position int, name string, passed boolean, blocking boolean,"
                 " detail string, failing_rows bigint")


class ReportWriter:
    def __init__(self, watched: str, out: str, expected: int | None = 10):
        self.watched = watched
        self.out = out
        self.expected = expected

    def __call__(self, announced: DataFrame, epoch_id: int) -> None:
        spark = announced.sparkSession
        report = quality_report(landed_rows(announced, self.watched), self.expected)
        earlier = [n for n in fs.list_names(spark, self.out)
                   if n.startswith("epoch=") and n != f"epoch={epoch_id}"]
        if earlier:
            done = (spark.read.schema(REPORT_SCHEMA).parquet(
                *[f"{self.out}/{n}" for n in earlier]).select("batch_id").distinct())
            report = report.join(done, "batch_id", "left_anti")
        report.write.mode("overwrite").parquet(f"{self.out}/epoch={epoch_id}")


def streaming_quality_reports(spark: SparkSession, root: str, landed: DataFrame,
                              expected: int | None = 10, folders_per_trigger: int | None = None
                              ) -> DataFrame:
    """Land ``landed``, report every batch as a stream, and read all reports back."""
    watched, checkpoint = stream_paths(root)
    out = f"{root}/reports"
    publish_batches(landed, watched)
    query = (landed_stream(spark, watched, folders_per_trigger).writeStream
             .foreachBatch(ReportWriter(watched, out, expected))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_reports(spark, out)


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    names = [n for n in fs.list_names(spark, out) if n.startswith("epoch=")]
    if not names:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*[f"{out}/{n}" for n in names]).select(
        F.col("batch_id"), "position", "name", "passed", "blocking", "detail", "failing_rows")
