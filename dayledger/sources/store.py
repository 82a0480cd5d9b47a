"""Parquet-backed tables of the warehouse: facts, dimension, gold rollups and run log.

The fact table is Parquet partitioned by calendar month and a hash bucket of
the entity id.  Parquet has no MERGE, so an upsert

1. reads only the (month, bucket) partitions the incoming rows touch
   (partition pruning),
2. computes the new content of those partitions and writes it to a fresh
   staging folder with a ``_READY`` marker listing them,
3. moves the old folders of exactly those partitions aside and the staged ones
   into their place, then writes ``_DONE``.

A failure before step 3 leaves the table untouched.  A failure during step 3 is
repaired by :meth:`FactStore.recover`, which redoes every staged change that is
ready but not done; redoing it is harmless because it moves only what is still staged.
Only the list of touched partitions reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from dayledger.sources import fs
from dayledger.spec import FACT_SCHEMA, RUN_LOG_SCHEMA, WEATHER, TableSpec

MONTH = "month"
BUCKET = "bucket"
SOURCE_BATCH = "source_batch"
STOPPED_AFTER_STAGING = "stopped after staging"
# Facts in one (month, bucket) partition, at most: one task merges and sorts them in memory.
PARTITION_ROWS = 1_000_000
# Prefix of the marker that makes a whole version of a table current.
_CURRENT = "_current-"


class DeliberateStop(RuntimeError):
    """Stands for a process that is killed after staging a write: it neither cleans up nor logs."""


def _stamp() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class MonthTable:
    """A Parquet table partitioned by ``month`` (and optionally an entity bucket)
    whose partitions are replaced as a whole."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_cols: tuple[str, ...] = (MONTH,)):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_cols = partition_cols
        self.stage = f"{root}/stage"

    @property
    def data(self) -> str:
        """Folder of the current content: the newest version written as a whole, if any."""
        marks = [n for n in fs.list_names(self.spark, self.root) if n.startswith(_CURRENT)]
        return f"{self.root}/{marks[-1][len(_CURRENT):] if marks else 'data'}"

    def replace_all(self, content: DataFrame, note: str = "") -> None:
        """Make ``content`` the whole table; partitions that it lacks are gone.

        The marker that makes the new version current holds ``note``.
        """
        self.recover()
        name = f"data-{_stamp()}"
        (content.select(*self.schema.fieldNames()).repartition(*self.partition_cols)
         .write.partitionBy(*self.partition_cols).parquet(f"{self.root}/{name}"))
        fs.write_text(self.spark, f"{self.root}/{_CURRENT}{name}", note)

    def _part_filter(self, parts: list[tuple]):
        cond = F.lit(True)
        for i, c in enumerate(self.partition_cols):
            cond = cond & F.col(c).isin(sorted({p[i] for p in parts}))
        return cond

    def read(self, parts: list[tuple] | None = None) -> DataFrame:
        """The stored rows, pruned to the partitions ``parts`` when given."""
        if not fs.exists(self.spark, self.data):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.data)
        if parts is not None:
            df = df.filter(self._part_filter(parts))
        return df

    def parts_of(self, rows: DataFrame) -> list[tuple]:
        """The distinct partitions ``rows`` fall in: a short list, the only thing collected."""
        got = rows.select(*self.partition_cols).distinct().collect()
        return sorted(tuple(r) for r in got)

    def parts_frame(self, parts: list[tuple]) -> DataFrame:
        fields = [self.schema[c] for c in self.partition_cols]
        return self.spark.createDataFrame(parts, T.StructType(fields))

    def replace_partitions(self, content: DataFrame, parts: list[tuple],
                           fail_after_stage: bool = False, dealt: bool = False) -> None:
        """Make ``content`` the whole content of the partitions ``parts``.

        The new content is staged first; a ``_READY`` marker lists the
        partitions; then the staged folders take their places and ``_DONE``
        is written.  ``dealt`` says that each partition's rows already lie in one task.
        """
        if not parts:
            return
        content = content.select(*self.schema.fieldNames())
        txn = f"{self.stage}/{_stamp()}"
        if not dealt:
            content = content.repartition(*self.partition_cols)
        content.write.partitionBy(*self.partition_cols).parquet(f"{txn}/data")
        listed = [[v.isoformat() if hasattr(v, "isoformat") else v for v in p] for p in parts]
        fs.write_text(self.spark, f"{txn}/_READY", json.dumps(listed))
        if fail_after_stage:
            raise DeliberateStop(STOPPED_AFTER_STAGING)
        self._apply(txn)

    def _apply(self, txn: str) -> None:
        """Put the staged partition folders in place; the folders they replace stay in ``txn``."""
        data = self.data
        folders = [""]
        for c in self.partition_cols:
            folders = [f"{f}/{n}" for f in folders for n in fs.list_names(self.spark, f"{txn}/data{f}")
                       if n.startswith(f"{c}=")]
        for folder in folders:
            if fs.exists(self.spark, f"{data}{folder}"):
                fs.move_folder(self.spark, f"{data}{folder}", f"{txn}/replaced{folder}")
            fs.move_folder(self.spark, f"{txn}/data{folder}", f"{data}{folder}")
        fs.write_text(self.spark, f"{txn}/_DONE", "done\n")

    def recover(self) -> int:
        """Finish the change that a stopped write left ready; returns how many were finished.

        Every write starts with this, so only the newest ready change can be pending, and no
        older staged copy ever overwrites newer rows.
        """
        for name in reversed(fs.list_names(self.spark, self.stage)):
            txn = f"{self.stage}/{name}"
            if fs.exists(self.spark, f"{txn}/_READY"):
                if fs.exists(self.spark, f"{txn}/_DONE"):
                    return 0
                self._apply(txn)
                return 1
        return 0


class FactStore(MonthTable):
    """The fact table: one row per (entity, date), partitioned by month and by a
    hash bucket of the entity, so a load rewrites only the (month, bucket)
    partitions its keys fall in, never a whole month of every entity.

    The number of buckets follows from the fullest month when the table is first written.  It
    is kept in the marker of the current version, so every later job uses the same one;
    :meth:`fit_buckets` changes both together once the table has outgrown it."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = WEATHER,
                 partition_rows: int = PARTITION_ROWS):
        fields = list(FACT_SCHEMA.fields) + [
            T.StructField(SOURCE_BATCH, T.LongType()),
            T.StructField(MONTH, T.DateType()),
            T.StructField(BUCKET, T.IntegerType()),
        ]
        super().__init__(spark, root, T.StructType(fields), (MONTH, BUCKET))
        self.spec = spec
        self.partition_rows = partition_rows

    @property
    def buckets(self) -> int | None:
        """The stored number of buckets; none before the first write."""
        marks = [n for n in fs.list_names(self.spark, self.root) if n.startswith(_CURRENT)]
        if marks:
            return int(fs.read_text(self.spark, f"{self.root}/{marks[-1]}"))
        # Tables written before the number was stored have four.
        return 4 if fs.exists(self.spark, f"{self.root}/data") else None

    def replace_all(self, content: DataFrame, note: str = "") -> None:
        """Make ``content``, with its partition columns, the whole table; ``note`` is the number
        of buckets it uses, by default the stored one."""
        super().replace_all(content, note or str(self.buckets or 1))

    def _fitting_buckets(self, rows: DataFrame) -> int:
        """How many buckets keep the fullest month's partitions within ``partition_rows``."""
        fullest = (rows.groupBy(F.trunc(self.spec.date, "month")).count()
                   .agg(F.max("count")).first()[0] or 0)
        return max(1, -(-fullest // self.partition_rows))

    def bucket_of(self, entity: str, buckets: int | None = None):
        """The bucket of an entity id: a stable hash modulo the number of buckets."""
        return F.pmod(F.xxhash64(F.col(entity)), F.lit(buckets or self.buckets or 1)).cast("int")

    def _with_parts(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        return rows.withColumn(MONTH, F.trunc(self.spec.date, "month")).withColumn(
            BUCKET, self.bucket_of(self.spec.entity, buckets))

    def facts(self) -> DataFrame:
        """The fact table as users see it."""
        return self.read().select(*FACT_SCHEMA.fieldNames())

    def initialise(self, facts: DataFrame) -> None:
        """Write ``facts`` as the whole table (rows stamped ``source_batch`` null)."""
        if self.buckets:
            raise ValueError(f"{self.root} already holds facts")
        buckets = self._fitting_buckets(facts)
        rows = facts.select(*FACT_SCHEMA.fieldNames()).withColumn(SOURCE_BATCH, F.lit(None).cast("long"))
        self.replace_all(self._with_parts(rows, buckets), note=str(buckets))

    def fit_buckets(self) -> int:
        """Write the table anew if its months have outgrown its buckets; returns their number.

        Loads never do this by themselves, since it writes every fact again; run it when many
        entities have been added.  A stopped run leaves the table as it was.
        """
        self.recover()
        stored, fitting = self.buckets or 1, self._fitting_buckets(self.read())
        if fitting <= stored:
            return stored
        self.replace_all(self._with_parts(self.read(), fitting), note=str(fitting))
        return fitting

    def write_rows(self, rows: DataFrame, loaded_at: dt.datetime, latest_wins: bool = False,
                   fail_after_stage: bool = False) -> list[tuple]:
        """Replace whole rows by key with ``rows`` (unique keys, typed date).

        Without ``latest_wins`` incoming rows always replace stored ones.  With it,
        rows carry ``source_batch`` and only replace a stored row from an older batch
        or from a direct load, so applying landed batches in any grouping or arrival
        order ends in the batch-order result.
        Returns the touched (month, bucket) partitions.
        """
        self.recover()
        spec = self.spec
        if SOURCE_BATCH not in rows.columns:
            rows = rows.withColumn(SOURCE_BATCH, F.lit(None).cast("long"))
        # The rows may be dear to compute and are read several times: for their partitions and
        # for the merge.
        rows = rows.select(*spec.fact_columns, F.col(SOURCE_BATCH).cast("long").alias(SOURCE_BATCH)
                           ).persist(StorageLevel.DISK_ONLY)
        try:
            return self._merge(rows, loaded_at, latest_wins, fail_after_stage)
        finally:
            rows.unpersist()

    def _merge(self, rows: DataFrame, loaded_at: dt.datetime, latest_wins: bool,
               fail_after_stage: bool) -> list[tuple]:
        spec = self.spec
        if not self.buckets:
            empty = self.spark.createDataFrame([], self.schema)
            self.replace_all(empty, note=str(self._fitting_buckets(rows)))
        incoming = self._with_parts(rows.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
                                    ).withColumn("_in", F.lit(1))
        parts = self.parts_of(incoming)
        if not parts:
            return []
        # Only the exact touched partitions; the pair list is bounded by months x buckets.
        current = self.read(parts).join(
            F.broadcast(self.parts_frame(parts)), list(self.partition_cols), "left_semi"
        ).withColumn("_in", F.lit(0))
        if latest_wins:
            # A key lies in one partition, so dealing rows out by partition serves both the
            # grouping by key and the write.
            both = current.unionByName(incoming).repartition(*self.partition_cols)
            rank = F.struct(F.coalesce(F.col(SOURCE_BATCH), F.lit(-(2 ** 62))), F.col("_in"))
            key = [*self.partition_cols, *spec.key]
            cols = [c for c in self.schema.fieldNames() if c not in key]
            merged = both.groupBy(*key).agg(
                F.max_by(F.struct(*cols), rank).alias("_w")
            ).select(*key, *[F.col("_w." + c).alias(c) for c in cols])
        else:
            kept = current.join(incoming.select(*spec.key), list(spec.key), "left_anti")
            merged = kept.unionByName(incoming)
        self.replace_partitions(merged, parts, fail_after_stage, dealt=latest_wins)
        return parts


class TableFolder:
    """A whole-table Parquet folder, replaced by writing a new version each time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write_version(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current once its commit marker exists."""
        name = f"v-{_stamp()}"
        df.write.parquet(f"{self.root}/{name}")
        fs.write_text(self.spark, f"{self.root}/_committed-{name}", name)
        return f"{self.root}/{name}"

    def current(self) -> str | None:
        names = [n for n in fs.list_names(self.spark, self.root) if n.startswith("_committed-")]
        return f"{self.root}/{names[-1][len('_committed-'):]}" if names else None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current())


class PendingChanges:
    """City-months that are about to change, noted until all that is derived from them has followed.

    A job writes its note before it changes a table and settles it at the very end, so after a
    stop anywhere in between the next job knows what may be out of date.
    """

    SCHEMA = "city_id string, month date, facts_changed boolean"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def note(self, touched: DataFrame, facts_changed: bool) -> None:
        """Note the distinct (city_id, month) pairs of ``touched``."""
        name = _stamp()
        (touched.select("city_id", MONTH).distinct().withColumn("facts_changed", F.lit(facts_changed))
         .write.parquet(f"{self.root}/{name}"))
        fs.write_text(self.spark, f"{self.root}/_noted-{name}", name)

    def open_notes(self) -> list[str]:
        """Names of the notes that are not settled yet."""
        marks = fs.list_names(self.spark, self.root)
        settled = {n[len("_settled-"):] for n in marks if n.startswith("_settled-")}
        noted = [n[len("_noted-"):] for n in marks if n.startswith("_noted-")]
        return [n for n in noted if n not in settled]

    def read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(*[f"{self.root}/{n}" for n in names])

    def settle(self, names: list[str]) -> None:
        for name in names:
            fs.write_text(self.spark, f"{self.root}/_settled-{name}", name)


class RunLog:
    """The append-only run log; logged rows are never rewritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.root):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.root)

    def append(self, rows: DataFrame) -> None:
        """Append rows whose run id is not logged yet (replays add nothing)."""
        rows = rows.select(*RUN_LOG_SCHEMA.fieldNames())
        if fs.exists(self.spark, self.root):
            rows = rows.join(self.read().select("run_id"), "run_id", "left_anti")
        rows.write.mode("append").parquet(self.root)
