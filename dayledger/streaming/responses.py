"""Source responses on a stream: land each request's rows once its outcome is known.

Attempts may arrive in any order and over several micro-batches.  A request's
outcome is known at its first usable attempt once every earlier attempt has
been seen, or when all four attempts have been seen without a usable one.  Each
micro-batch joins its attempts with those still waiting, resolves all of them with
the batch rule (``fetch_outcomes``) and lands the requests whose outcome is known.
The other attempts wait in a table for the next micro-batch.  Attempts of requests that an
earlier epoch decided are left out, so a late duplicate never lands twice.  Each epoch writes its
outcomes, rows, failures and waiting attempts to folders of its own, replaced on replay.

When the input is closed (an ``availableNow`` run that has read everything),
requests still waiting -- their attempts stopped early or skipped a number --
are resolved from the attempts seen and written to a ``final`` output, replaced on every close.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dayledger.sources import fs
from dayledger.sources.responses import check_outcomes, failures, fetch_outcomes, flatten_checked
from dayledger.spec import MAX_ATTEMPTS

ATTEMPT_SCHEMA = ("attempt_id bigint, request_id bigint, city_id string, window_start date, "
                  "window_end date, attempt int, requested_at timestamp, http_status int, "
                  "error string, body string")
ROW_SCHEMA = ("request_id bigint, pos int, city_id string, city_name string, country string, "
              "latitude double, longitude double, observed_date string, "
              "temperature_2m_max double, temperature_2m_min double, "
              "temperature_2m_mean double, precipitation_sum double, windspeed_10m_max double")
FAILURE_SCHEMA = "request_id bigint, city_id string, failure string"
DECIDED_SCHEMA = "request_id bigint"
# Attempts of one landed file, about.
FILE_ATTEMPTS = 50_000
# A micro-batch takes at most this many files, so a long backlog comes in parts.
MAX_FILES_PER_TRIGGER = 64


def publish_attempts(attempts: DataFrame, watched: str, files: int | None = None) -> int:
    """Land attempts as files in an arbitrary order (hashed by attempt id); returns their number.

    By default there are as many files as the attempts fill, and at least eight.
    """
    files = files or max(8, -(-attempts.count() // FILE_ATTEMPTS))
    private = f"{watched}-incoming/{uuid.uuid4().hex}"
    attempts.repartition(files, "attempt_id").write.parquet(private)
    spark = attempts.sparkSession
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(private)
    fsys = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dst = jvm.org.apache.hadoop.fs.Path(watched)
    fsys.mkdirs(dst)
    for status in fsys.listStatus(src):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".parquet"):
            fsys.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(dst, name))
    return files


class OutcomeLander:
    """``foreachBatch`` body: resolve requests, land rows and failures, keep what must wait."""

    def __init__(self, out: str, dim: DataFrame):
        self.out = out
        self.dim = dim

    def __call__(self, arrived: DataFrame, epoch_id: int) -> None:
        spark, out = arrived.sparkSession, self.out
        outcomes = f"{out}/outcomes"
        decided = _read_parts(spark, outcomes, DECIDED_SCHEMA, _epochs(spark, outcomes, epoch_id))
        attempts = (arrived.filter(arrived["attempt"].between(1, MAX_ATTEMPTS))
                    .join(decided, "request_id", "left_anti")
                    .unionByName(waiting_attempts(spark, out, epoch_id)))
        epoch = f"epoch={epoch_id}"
        _land(fetch_outcomes(attempts).filter("known"), self.dim, out, epoch)
        (attempts.join(_read_parts(spark, outcomes, DECIDED_SCHEMA, [epoch]), "request_id", "left_anti")
         .write.mode("overwrite").parquet(f"{out}/waiting/{epoch}"))


def _land(outcomes: DataFrame, dim: DataFrame, out: str, part: str) -> None:
    """Write resolved requests with their parsed payload, then their rows and failures from that."""
    check_outcomes(outcomes, dim).drop("body").write.mode("overwrite").parquet(f"{out}/outcomes/{part}")
    checked = outcomes.sparkSession.read.parquet(f"{out}/outcomes/{part}")
    flatten_checked(checked, dim).write.mode("overwrite").parquet(f"{out}/rows/{part}")
    failures(checked).write.mode("overwrite").parquet(f"{out}/failures/{part}")


def waiting_attempts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The attempts that the newest epoch (older than ``before``) left without a known outcome."""
    return _read_parts(spark, f"{out}/waiting", ATTEMPT_SCHEMA, _epochs(spark, f"{out}/waiting", before)[-1:])


def streaming_response_landing(spark: SparkSession, root: str, attempts: DataFrame,
                               dim: DataFrame, files_per_trigger: int | None = None
                               ) -> tuple[DataFrame, DataFrame]:
    """Stream ``attempts`` and return (landed rows, failures) read back.

    By default a micro-batch takes a quarter of the files, within ``MAX_FILES_PER_TRIGGER``.
    """
    watched, checkpoint, out = f"{root}/attempts", f"{root}/checkpoint", f"{root}/out"
    files = publish_attempts(attempts, watched)
    stream = (spark.readStream.schema(ATTEMPT_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger or min(-(-files // 4), MAX_FILES_PER_TRIGGER))
              .parquet(watched))
    query = (stream.writeStream.foreachBatch(OutcomeLander(out, dim))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    close_pending(spark, out, dim)
    return _read_outputs(spark, f"{out}/rows", ROW_SCHEMA), _read_outputs(spark, f"{out}/failures", FAILURE_SCHEMA)


def close_pending(spark: SparkSession, out: str, dim: DataFrame) -> None:
    """Resolve, from the attempts seen, every request the stream has not decided."""
    _land(fetch_outcomes(waiting_attempts(spark, out)), dim, out, "final")


def _epochs(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The epoch folders in ``folder``, oldest first, if given only those older than ``before``."""
    numbers = sorted(int(n[len("epoch="):]) for n in fs.list_names(spark, folder) if n.startswith("epoch="))
    return [f"epoch={n}" for n in numbers if before is None or n < before]


def _read_parts(spark: SparkSession, folder: str, schema: str, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in names])


def _read_outputs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All epochs' output and that of the last close."""
    final = [n for n in fs.list_names(spark, folder) if n == "final"]
    return _read_parts(spark, folder, schema, _epochs(spark, folder) + final)
