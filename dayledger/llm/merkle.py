"""A hash tree over a table, and the check of any row against its root.

Rows of one tree are leaves in order of their id.  Every run of up to eight neighbours is hashed
into a node above, until one is left; the tops of all trees, in order of their names, form a last
tree in the same way.  Built levels are stored as rows linked to their parents.  To check rows, a
recursive query climbs from every run of leaves, adds the siblings it meets and folds the claimed
digests with them, up to the root.  Leaves of one run share all siblings above it, so they climb
in one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dayledger.session import new_work_dir, read_table

FAN_OUT = 8
# The tree above all others.
TOP = -1

CLIMB = """
WITH RECURSIVE climb (tree, height, at, run, folded, path) AS (
  SELECT tree, height, at, run, folded, path FROM starts
  UNION ALL
  SELECT n.up_tree, n.up_height, n.up, c.run,
         transform(c.folded, x -> unhex(sha2(lower(hex(concat(n.before, x, n.after))), 256))),
         concat(c.path, n.before, n.after)
  FROM climb c JOIN nodes n ON c.tree = n.tree AND c.height = n.height AND c.at = n.at
)
SELECT run, folded, path FROM climb WHERE tree = {tree} AND height = {height}
"""


def encoded(*columns: str | Column) -> Column:
    """The values as one text from which they can be read back: ``-`` for null, else ``bytes:value``."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _hashed(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda a, b: F.concat(a, b))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the leaves of each tree within a sorted partition from 0."""
    tree, seen = None, 0
    for batch in batches:
        trees = batch.column("tree").to_numpy()
        edges = np.flatnonzero(np.diff(trees, prepend=trees[:1] - 1, append=trees[-1:] - 1))
        at = np.empty(len(batch), np.int64)
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            seen = seen if trees[start] == tree else 0
            at[start:end] = np.arange(seen, seen + end - start)
            tree, seen = trees[start], seen + end - start
        yield batch.append_column("at", pa.array(at))


def _in_order(leaves: DataFrame, stored: str) -> DataFrame:
    """Leaves with ``at``, their place in their tree, and ``size``, its number of leaves."""
    spark = leaves.sparkSession
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
    order = ["tree", "doc_id", "leaf", "claimed"]
    (leaves.repartitionByRange("tree", "doc_id", "leaf").sortWithinPartitions(*order)
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(_counted, f"{fields}, part int, at bigint").write.parquet(f"{stored}/in-order"))
    rows = spark.read.parquet(f"{stored}/in-order")
    # A row for each tree in each partition: no more than partitions and trees together.
    found = rows.groupBy("tree", "part").agg((F.max("at") + 1).alias("n"))
    tree = Window.partitionBy("tree")
    bases = found.select("tree", "part", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("base"))
    return rows.join(bases, ["tree", "part"]).withColumn("at", F.col("at") + F.col("base")).drop("part", "base")


def _runs(level: DataFrame, *member: str) -> DataFrame:
    """Neighbours gathered into their runs; ``size`` becomes the number of runs in the tree."""
    return (level.withColumn("up", F.expr(f"at div {FAN_OUT}")).groupBy("tree", "size", "up")
            .agg(F.array_sort(F.collect_list(F.struct("at", *member))).alias("members"))
            .select("tree", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
                    (F.col("size") == 1).alias("alone"), F.col("up").alias("at"), "members"))


def _digests(member: str) -> Column:
    return F.transform("members", lambda m: m[member])


def _around(digests: Column, place: Column) -> tuple[Column, Column]:
    """What stands before and after a member of a run, each as one text of digests."""
    return _joined(F.slice(digests, 1, place)), _joined(F.slice(digests, place + 2, FAN_OUT))


def _build(level: DataFrame, stored: str) -> tuple[DataFrame, DataFrame]:
    """Build trees from their nodes of height 1, a level at a time.

    Returns the ``tops``, and all runs below them as rows of ``tree``, ``height`` and ``members``.
    """
    spark, height = level.sparkSession, 1
    while True:
        level.filter("size = 1").select("tree", F.lit(height).alias("height"), "digest").write.mode("append").parquet(f"{stored}/tops")
        runs = _runs(level.filter("size > 1"), "digest").withColumn("height", F.lit(height))
        runs.write.mode("append").parquet(f"{stored}/runs-{height}")
        runs = spark.read.parquet(f"{stored}/runs-{height}")
        if runs.isEmpty():
            return spark.read.parquet(f"{stored}/tops"), spark.read.parquet(*[f"{stored}/runs-{h}" for h in range(1, height + 1)])
        level = runs.select("tree", "size", "at", _hashed(_text(_joined(_digests("digest")))).alias("digest"))
        height += 1


def _linked(runs: DataFrame) -> DataFrame:
    """A row for each node below the top: its parent and the siblings before and after it."""
    before, after = _around(_digests("digest"), F.col("place"))
    return (runs.select("*", F.posexplode("members").alias("place", "member"))
            .select("tree", "height", F.col("member.at").alias("at"), F.col("tree").alias("up_tree"),
                    (F.col("height") + 1).alias("up_height"), F.col("at").alias("up"),
                    before.alias("before"), after.alias("after")))


def _climb(starts: DataFrame, nodes: DataFrame, root: Row) -> DataFrame:
    """Climb from all starts to the root.

    The recursion runs in a session of its own: it has more rows than Spark allows by default, and
    with adaptive planning its small last step would leave all rows in one partition.
    """
    spark = starts.sparkSession
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    stored = new_work_dir(spark, "merkle-climb")
    for name, rows in (("starts", starts), ("nodes", nodes)):
        rows.write.parquet(f"{stored}/{name}")
        own.read.parquet(f"{stored}/{name}").createTempView(name)
    own.sql(CLIMB.format(tree=root["tree"], height=root["height"])).write.parquet(f"{stored}/climbed")
    return spark.read.parquet(f"{stored}/climbed")


def verify(leaves: DataFrame) -> DataFrame:
    """Build the trees over ``leaves`` and check every claimed digest against the root.

    ``leaves`` has ``doc_id``, ``tree_name``, ``leaf`` (the row's digest, binary) and ``claimed`` (the
    digest to check; equal to ``leaf`` for an unchanged row).  Returns ``doc_id``, ``leaf``,
    ``subroot`` (of its tree), ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (what the claim and the siblings lead to) and ``verified``.  A null name sorts
    first and is a tree like others; null ids come first in theirs, repeated rows stand side by
    side.  No leaves give no rows.
    """
    spark = leaves.sparkSession
    stored = new_work_dir(spark, "merkle")
    leaves.select("doc_id", "tree_name", "leaf", "claimed").write.parquet(f"{stored}/leaves")
    leaves = spark.read.parquet(f"{stored}/leaves")
    # One row for each tree.
    names = leaves.select("tree_name").distinct().withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("tree_name").asc_nulls_first())).cast("bigint") - 1)
    trees = leaves.join(names.withColumnRenamed("tree_name", "name"), F.col("tree_name").eqNullSafe(F.col("name")))
    ordered = _in_order(trees.select("tree", "doc_id", "leaf", "claimed"), stored)
    (_runs(ordered, "doc_id", "leaf", "claimed").withColumn("run", F.monotonically_increasing_id())
     .write.parquet(f"{stored}/leaf-runs"))
    runs = spark.read.parquet(f"{stored}/leaf-runs")

    whole = _hashed(_text(_joined(_digests("leaf"))))
    tops, below = _build(runs.select("tree", "size", "at", F.when(
        F.col("alone"), F.col("members")[0]["leaf"]).otherwise(whole).alias("digest")), f"{stored}/trees")
    last, above = _build(tops.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(tops.count()).cast("bigint").alias("size"),
                                     F.col("tree").alias("at"), "digest"), f"{stored}/top")
    root = (last if above.count() else tops).first()
    if root is None:
        return leaves.select("doc_id", *[F.lit("").alias(c) for c in (
            "leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))

    # The lowest nodes of the last tree are the tops of the others.
    links = _linked(above)
    own = tops.select(F.col("tree").alias("own_tree"), F.col("height").alias("own_height"))
    entries = links.filter("height = 1").join(own, F.col("at") == F.col("own_tree")).select(
        F.col("own_tree").alias("tree"), F.col("own_height").alias("height"), F.lit(0).cast("bigint").alias("at"),
        "up_tree", "up_height", "up", "before", "after")
    nodes = _linked(below).unionByName(entries).unionByName(links.filter("height > 1"))
    folded = F.transform("members", lambda m, i: F.when(F.col("alone"), m["claimed"]).otherwise(_hashed(_text(F.concat(
        _around(_digests("leaf"), i)[0], m["claimed"], _around(_digests("leaf"), i)[1])))))
    starts = runs.select("tree", F.lit(1).alias("height"), "at", "run", folded.alias("folded"), F.lit(b"").alias("path"))
    climbed = _climb(starts, nodes, root)

    each = (runs.join(climbed, "run").join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
            .select("*", F.posexplode("members").alias("place", "member")))
    proof = F.concat(*_around(_digests("leaf"), F.col("place")), F.col("path"))
    reached = F.get("folded", F.col("place"))
    return each.select(
        "member.doc_id", _text(F.col("member.leaf")).alias("leaf"), _text(F.col("subroot")).alias("subroot"),
        F.lit(root["digest"].hex()).alias("root"), F.sha2(_text(proof), 256).alias("proof_sha256"),
        _text(reached).alias("folded_root"), (reached == F.lit(bytes(root["digest"]))).alias("verified"))


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check the documents against a manifest after a third of them lost its capital letters."""
    docs = read_table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    row = ["doc_id", "source", "lang", "n_chars"]
    return verify(docs.select("doc_id", F.col("lang").alias("tree_name"), _hashed(encoded(*row, "text")).alias("leaf"),
                              _hashed(encoded(*row, changed)).alias("claimed")))
