"""Incremental ingest: landed batches arrive as files and stream through the gate.

Landing protocol: ``publish_batches`` writes landed rows as Parquet folders that
each hold whole batches, in as many files as their size asks for.  Once all are
written it announces every folder by a small file below the watched folder.  The
stream reads these announcements, so a micro-batch always holds whole batches,
however large they are and however the announcements are grouped.

Each micro-batch (``foreachBatch``) gates its batches, reduces the accepted
ones to the latest row per key and merges them into the fact table with
latest-batch-wins, then appends one run log row per batch (run ids derive from
batch ids, so a replay adds none).  Merging by batch id makes the result equal
to applying batches one by one in ascending batch_id, independent of file
arrival order or micro-batch grouping, and makes a replayed micro-batch
harmless.  A stopped write is finished from its staged copy before the next
micro-batch (``Warehouse.recover``).  No watermark is used: late corrections
must never be dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.dates import iso_date
from dayledger.plans.warehouse import (
    Warehouse, apply_landed_batches, batch_windows, log_failed_batches, log_gated_batches,
    refresh_gold, utc_now,
)
from dayledger.sources import fs
from dayledger.sources.store import MONTH, STOPPED_AFTER_STAGING, DeliberateStop
from dayledger.spec import LANDED_SCHEMA


# Rows of one announced folder, about; a single batch may have more.
FOLDER_ROWS = 500_000_000
# Rows of one landed file, about.
FILE_ROWS = 1_000_000
# A micro-batch takes this many announced folders, so a long backlog comes in parts.
FOLDERS_PER_TRIGGER = 2
SLICE = "slice"


def publish_batches(landed: DataFrame, watched: str, folders: int | None = None,
                    file_rows: int = FILE_ROWS) -> int:
    """Land ``landed`` rows for the streams that watch ``watched``; returns the number of folders.

    Batches are spread over ``folders`` by a hash of their id (by default, as many as the rows
    fill), and sorted rows over files of about equal size, so that many tasks write a very large
    batch.  Rows that fill one folder are written as they come, without a shuffle.  All folders are announced at once, so a call that was stopped can be repeated.
    Publish all rows of a batch in one call.
    """
    spark = landed.sparkSession
    rows = landed.count()
    folders = folders or -(-rows // FOLDER_ROWS) or 1
    files = -(-rows // file_rows) or 1
    name = uuid.uuid4().hex
    columns = LANDED_SCHEMA.fieldNames()
    if folders == 1:
        if rows:
            (landed.select(*columns).write.option("maxRecordsPerFile", file_rows)
             .parquet(f"{watched}-rows/{name}/{SLICE}=0"))
    else:
        (landed.select(*columns, F.pmod(F.xxhash64("batch_id"), F.lit(folders)).alias(SLICE))
         .repartitionByRange(files, SLICE, "batch_id", F.xxhash64(*columns))
         .write.partitionBy(SLICE).parquet(f"{watched}-rows/{name}"))
    written = [n for n in fs.list_names(spark, f"{watched}-rows/{name}") if n.startswith(SLICE)]
    notes = f"{watched}-rows/{name}/_announced"
    fs.write_text(spark, f"{notes}/_folders", str(len(written)))
    for folder in written:
        fs.write_text(spark, f"{notes}/{folder}", f"{name}/{folder}\n")
    fs.move_folder(spark, notes, f"{watched}/{name}")
    return len(written)


def landed_stream(spark: SparkSession, watched: str, folders_per_trigger: int | None = None
                  ) -> DataFrame:
    """The announced folders of landed batches as a stream; see :func:`landed_rows`."""
    return (spark.readStream.option("maxFilesPerTrigger", folders_per_trigger or FOLDERS_PER_TRIGGER)
            .option("recursiveFileLookup", True).text(watched))


def landed_rows(announced: DataFrame, watched: str) -> DataFrame:
    """The landed rows, with an explicit schema, of the folders that a micro-batch announces."""
    spark = announced.sparkSession
    # A short list: at most as many names as a micro-batch takes folders.
    names = [row.value for row in announced.distinct().collect()]
    if not names:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(*[f"{watched}-rows/{name}" for name in names])


class BatchApplier:
    """The ``foreachBatch`` body: gate, merge, log and optionally refresh gold."""

    def __init__(self, wh: Warehouse, watched: str, expected: int | None = 10,
                 refresh_gold: bool = False, fail_on_epoch: int | None = None):
        self.wh = wh
        self.watched = watched
        self.expected = expected
        self.refresh_gold = refresh_gold
        self.fail_on_epoch = fail_on_epoch

    def __call__(self, announced: DataFrame, epoch_id: int) -> None:
        wh = self.wh
        wh.recover()
        # Read from the landed files each time: they hold the rows by column, and a copy of a large
        # micro-batch would take the memory that its checks need.
        micro = landed_rows(announced, self.watched)
        started = utc_now()
        try:
            if micro.isEmpty():
                return
            fail = self.fail_on_epoch is not None and epoch_id == self.fail_on_epoch
            gate = apply_landed_batches(wh, micro, self.expected, fail_after_stage=fail)
            log_gated_batches(wh, gate, started, batch_windows(micro))
            if self.refresh_gold:
                applied = gate.filter("applied").select("batch_id")
                touched = (micro.join(applied, "batch_id", "left_semi")
                           .select("city_id",
                                   F.trunc(iso_date("observed_date"), "month").alias(MONTH))
                           .filter(F.col(MONTH).isNotNull()))
                refresh_gold(wh, touched)
            gate.unpersist()
        except DeliberateStop:
            raise
        except Exception as exc:
            log_failed_batches(wh, micro, started, exc)
            raise


def run_incremental_ingest(wh: Warehouse, watched: str, checkpoint: str,
                           expected: int | None = 10, refresh_gold: bool = False,
                           folders_per_trigger: int | None = None,
                           fail_on_epoch: int | None = None) -> None:
    """Process every landed batch not yet processed, then stop (``availableNow``)."""
    stream = landed_stream(wh.spark, watched, folders_per_trigger)
    query = (stream.writeStream
             .foreachBatch(BatchApplier(wh, watched, expected, refresh_gold, fail_on_epoch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def stream_paths(root: str) -> tuple[str, str]:
    """The watched landing folder and the checkpoint of an ingest rooted at ``root``."""
    return f"{root}/landing", f"{root}/checkpoint"


def incremental_ingest(spark: SparkSession, root: str, landed: DataFrame, facts: DataFrame,
                       dim: DataFrame, expected: int | None = 10, refresh_gold: bool = False,
                       folders_per_trigger: int | None = None) -> Warehouse:
    """Start a warehouse from ``facts``, land ``landed`` and ingest it as a stream."""
    wh = Warehouse.create(spark, f"{root}/warehouse", dim, facts)
    if refresh_gold:
        from dayledger.plans.warehouse import rebuild_gold
        rebuild_gold(wh)
    watched, checkpoint = stream_paths(root)
    publish_batches(landed, watched)
    run_incremental_ingest(wh, watched, checkpoint, expected, refresh_gold, folders_per_trigger)
    return wh


def restart_after_stop(spark: SparkSession, root: str, landed: DataFrame, facts: DataFrame,
                       dim: DataFrame, stop_batch: int, expected: int | None = 10) -> Warehouse:
    """Ingest up to batch ``stop_batch``, stop; stop again while writing; restart.

    The first run processes the batches up to ``stop_batch`` and ends.  The rest
    is then landed and a second run is stopped after staging its first write,
    before the table changes.  A third run on the same checkpoint and output
    finishes the staged write and replays the interrupted micro-batch.
    """
    wh = Warehouse.create(spark, f"{root}/warehouse", dim, facts)
    watched, checkpoint = stream_paths(root)
    publish_batches(landed.filter(F.col("batch_id") <= stop_batch), watched)
    run_incremental_ingest(wh, watched, checkpoint, expected)
    publish_batches(landed.filter(F.col("batch_id") > stop_batch), watched)
    first_new_epoch = _next_epoch(spark, checkpoint)
    try:
        run_incremental_ingest(wh, watched, checkpoint, expected,
                               fail_on_epoch=first_new_epoch)
    except Exception as exc:
        if STOPPED_AFTER_STAGING not in str(exc):
            raise
    run_incremental_ingest(wh, watched, checkpoint, expected)
    return wh


def _next_epoch(spark: SparkSession, checkpoint: str) -> int:
    names = [n for n in fs.list_names(spark, f"{checkpoint}/commits") if n.isdigit()]
    return max((int(n) for n in names), default=-1) + 1
