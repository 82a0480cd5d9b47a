"""Small file-system helpers over Hadoop's FileSystem API.

Markers and pointers are written through the same file system Spark uses, so
the warehouse works the same on a local folder, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it themselves; none if it lies in a store that only Spark reads."""
    fs, p = _fs_and_path(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toUri().getPath() \
        if fs.getUri().getScheme() == "file" else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, so that readers of the target's parent see all its files or none."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
