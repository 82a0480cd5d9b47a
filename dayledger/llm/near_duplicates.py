"""Find near-duplicate documents by a chosen-path join over their word n-grams.

Documents are sets of hashed runs of five words.  The join runs in three steps:

1. Equal sets are merged; only one representative of each goes on.
2. Each run sends every set down a random path: at each level a new random order ranks the
   tokens, every set picks the one ranked first, and sets that picked the same stay together.
   Similar sets mostly pick alike, others part soon.  Small buckets stop splitting; their
   members, and those of the last level, are compared by short sketches.  Runs repeat until a
   pair at the threshold has met with the target probability.
3. Sets joined by any candidate link form a family.  Inside families all pairs get their exact
   Jaccard similarity, in blocks of bounded size, and real links give each document its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.components import components
from dayledger.llm.text import LOWER, chunks, hashes, mix, shingles, tokens, utf8, whitespace_classes, whole_groups
from dayledger.session import new_work_dir, read_table

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
LEVELS = 3
# Sketch values beyond those that the paths use up, and the share of equal values at which two
# sets become candidates: far enough below SIMILARITY to lose none by chance.
SKETCH = 64
CANDIDATE = 0.5
SMALL_BUCKET = 64
# Bounds of a block inside a bucket or family: sets, and tokens in them.
BLOCK_SETS, BLOCK_TOKENS = 512, 500_000


def runs_needed(similarity: float = SIMILARITY, levels: int = LEVELS, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has shared a whole path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**levels))


def _token_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word runs of each text, ascending, and where each text's begin."""
    data, edges = utf8(column)
    data = LOWER[data]
    start, end, first = tokens(data, edges, whitespace_classes())
    codes, edges = shingles(hashes(data, start, end), first, WIDTH)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    order = np.lexsort((codes, owner))
    codes = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.searchsorted(owner[new], np.arange(len(edges)))


def _lowest(codes: np.ndarray, edges: np.ndarray, n: int) -> np.ndarray:
    """For each set, the lowest of its tokens under each of ``n`` random orders."""
    factors = np.random.default_rng(9).integers(1, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    short = (codes >> np.uint64(32)).astype(np.uint32)
    full = np.diff(edges) > 0
    out = np.zeros((len(edges) - 1, n), np.uint32)
    if full.any():
        for k, factor in enumerate(factors):
            out[full, k] = np.minimum.reduceat(short * factor, edges[:-1][full])
    return out


def _describe(runs: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            codes, edges = _token_sets(batch.column("text"))
            sizes = np.diff(edges)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes), dtype=np.uint64)])
            lowest = _lowest(codes, edges, runs * LEVELS + SKETCH)
            chosen = lowest[:, :runs * LEVELS].reshape(-1, runs, LEVELS).astype(np.uint64)
            path = np.broadcast_to(np.arange(runs, dtype=np.uint64), chosen.shape[:2])
            paths = np.empty(chosen.shape, np.uint64)
            for level in range(LEVELS):
                path = mix((path << np.uint64(32)) + path + chosen[:, :, level])
                paths[:, :, level] = path
            yield pa.record_batch({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "tokens": sizes,
                "code": mix(total[edges[1:]] - total[edges[:-1]] + sizes.astype(np.uint64)).view(np.int64),
                "paths": pa.ListArray.from_arrays(
                    np.arange(len(sizes) + 1, dtype=np.int32) * runs * LEVELS, pa.array(paths.reshape(-1).view(np.int64))),
                "sketch": pa.array([x.tobytes() for x in lowest[:, runs * LEVELS:]], pa.binary())})
    return run


def _in_blocks(members: DataFrame, key: str, parts: Column) -> DataFrame:
    """Spread groups of members over blocks so that all pairs of a group meet in some block.

    A group in p parts has a block for each pair of parts; ``side`` tells the parts apart.  Rows
    of a block stand together in one partition under the number ``block``.
    """
    part = F.pmod(F.xxhash64("id"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("other")
    return (members.withColumn("part", part).select("*", other)
            .withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("side", F.when(F.col("part") == F.col("other"), 0).when(
                F.col("part") < F.col("other"), 1).otherwise(2))
            .drop("part", "other").repartition("block").sortWithinPartitions("block"))


def _labels(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each member's component in a symmetric matrix of links."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _may_pair(side: np.ndarray) -> np.ndarray:
    """Pairs that a block answers for: all inside one part, or those across its two parts."""
    pairs = (side[:, None] != side[None, :]) | ((side[:, None] == 0) & (side[None, :] == 0))
    np.fill_diagonal(pairs, False)
    return pairs


def _new_links(linked: np.ndarray, side: np.ndarray) -> np.ndarray:
    """For each member the one it is to be linked with, or itself.

    A part's own block holds the part together.  A block across two parts adds only links between
    groups that are apart within their parts, so links grow with the members of a large group,
    not with its blocks.
    """
    at, labels = np.arange(len(side)), _labels(linked)
    within = _labels(linked & (side[:, None] == side[None, :]) & (side > 0))
    return np.where(within == at, labels, at)


def _blocks(table: pa.Table) -> Iterator[slice]:
    edges = np.flatnonzero(np.diff(table.column("block").to_numpy(), prepend=0, append=0) != 0)
    edges = np.unique(np.concatenate([[0], edges, [len(table)]]))
    return (slice(int(a), int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1)


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links by sketch, as few as hold each block's components together."""
    for table in whole_groups(batches, "block"):
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
        found: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
        for block in _blocks(table):
            own = sketches[block]
            equal = np.zeros((len(own), len(own)), np.uint8)
            for values in own.T:
                equal += values[:, None] == values[None, :]
            labels = _new_links(equal >= CANDIDATE * SKETCH, side[block])
            moved = labels != np.arange(len(labels))
            found.append(np.stack([ids[block][moved], ids[block][labels[moved]]]))
        a, b = np.concatenate(found, axis=1)
        yield pa.record_batch({"a": a, "b": b})


def _common(codes: list[np.ndarray]) -> np.ndarray:
    """Number of tokens that each pair of sets shares."""
    sizes = [len(x) for x in codes]
    which = np.unique(np.concatenate(codes), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(codes)), sizes)
    shared = np.bincount(which)[which] > 1
    column = np.unique(which[shared], return_inverse=True)[1]
    owner, total = owner[shared], np.zeros((len(codes), len(codes)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, (1 << 21) // len(codes))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((len(codes), width), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        total += present @ present.T
    return total


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links in families: for each set its number of linked documents and one real link."""
    for table in whole_groups(batches, "block"):
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        copies = table.column("copies").to_numpy()
        codes = [np.frombuffer(x, np.uint64) for x in table.column("codes").to_pylist()]
        found: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
        for block in _blocks(table):
            common, size = _common(codes[block]), np.array([len(x) for x in codes[block]])
            linked = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-3
            labels = _new_links(linked, side[block])
            linked &= _may_pair(side[block])
            some = linked.any(axis=1)
            found.append(np.stack([ids[block], ids[block][labels], linked @ copies[block]])[:, some])
        a, b, n = np.concatenate(found, axis=1)
        yield pa.record_batch({"a": a, "b": b, "links": n})


def _codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        codes, edges = _token_sets(batch.column("text"))
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*[batch.column(c) for c in rest], pa.array(
            [codes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())],
            names=[*rest, "codes"])


def _buckets(sets: DataFrame, stored: str, runs: int) -> DataFrame:
    """``bucket``, ``id`` and ``size`` of all buckets in which paths end with company."""
    spark = sets.sparkSession
    at = sets.select("id", "paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    step = [F.get("paths", F.col("run") * LEVELS + level) for level in range(LEVELS)]
    going, ended = at.select("id", *[s.alias(f"k{k}") for k, s in enumerate(step)]), []
    for level in range(LEVELS):
        key = f"k{level}"
        sizes = going.groupBy(key).agg(F.count("*").alias("size")).filter("size > 1")
        going.join(sizes, key).write.parquet(f"{stored}/level-{level}")
        together = spark.read.parquet(f"{stored}/level-{level}")
        last = F.lit(level == LEVELS - 1) | (F.col("size") <= SMALL_BUCKET)
        ended.append(together.filter(last).select(F.col(key).alias("bucket"), "id", "size"))
        going = together.filter(~last).drop("size", key)
    out = ended[0]
    for more in ended[1:]:
        out = out.union(more)
    return out


def _numbered(docs: DataFrame) -> DataFrame:
    """All rows, stored as ``doc`` with a number of their own in ``row``; ids may repeat or be null."""
    stored = new_work_dir(docs.sparkSession, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id``, ``links`` and ``copies`` of every document.

    Two documents are linked if the sets of their runs of five words (A-Z in lower case, parted
    by white space) have a Jaccard similarity of at least 0.8; a text of one to four words is a
    single run.  ``class_id`` is the smallest id that links lead to, ``links`` the number of
    documents linked with this one, ``copies`` the number with the same set, itself included.
    A null text, or one without words, has no links.  Repeated rows are copies of each other,
    each with a row in the result; other columns are ignored.
    """
    return _classes(_numbered(docs.select("doc_id", "text")), recall).drop("row", "kept")


def _classes(numbered: DataFrame, recall: float = RECALL) -> DataFrame:
    """Classes of numbered rows; ``kept`` marks one row of each class, of the smallest id."""
    spark, runs = numbered.sparkSession, runs_needed(recall=recall)
    stored = new_work_dir(spark, "near-duplicates")
    docs = numbered.select("row", "doc.doc_id", "doc.text")
    docs.mapInArrow(_describe(runs), "row bigint, doc_id bigint, tokens bigint, code bigint, paths array<bigint>, sketch binary"
                    ).write.parquet(f"{stored}/described")
    described = spark.read.parquet(f"{stored}/described")
    (described.filter("tokens > 0").groupBy("code").agg(
        F.min("row").alias("id"), F.count("*").alias("copies"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
     .write.parquet(f"{stored}/sets"))
    merged = spark.read.parquet(f"{stored}/sets")
    sets = described.join(merged.select("id"), F.col("row") == F.col("id")).select("id", "paths", "sketch", "tokens")

    buckets = _buckets(sets, stored, runs)
    sized = buckets.join(described.select(F.col("row").alias("id"), "sketch"), "id")
    candidates = _in_blocks(sized, "bucket", F.ceil(F.col("size") / BLOCK_SETS)).select(
        "block", "id", "side", "sketch").mapInArrow(_candidates, "a bigint, b bigint")
    families = components(candidates)

    members = families.join(merged, "id").join(
        described.select(F.col("row").alias("id"), "tokens"), "id")
    bounds = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("tokens") / BLOCK_TOKENS)).alias("parts"))
    members = members.join(bounds, "component").select("component", "id", "copies", "parts")
    sets = docs.join(members, F.col("row") == F.col("id")).select("component", "id", "copies", "parts", "text").mapInArrow(
        _codes, "component bigint, id bigint, copies bigint, parts bigint, codes binary")
    (_in_blocks(sets, "component", F.col("parts")).select("block", "id", "side", "copies", "codes")
     .mapInArrow(_links, "a bigint, b bigint, links bigint").write.parquet(f"{stored}/links"))
    links = spark.read.parquet(f"{stored}/links")
    classes = components(links.select("a", "b"))

    firsts = classes.join(merged.select("id", "first"), "id").groupBy("component").agg(F.min("first").alias("class_first"))

    known = (merged.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
             .join(classes.join(firsts, "component"), "id", "left")
             .select("code", F.coalesce("class_first", "first").alias("first"), "copies",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (described.select("row", "doc_id", F.when(F.col("tokens") > 0, F.col("code")).alias("code"))
            .join(known, "code", "left")
            .select("row", "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies"),
                    F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, of the smallest id, with all its columns."""
    numbered = _numbered(docs)
    surplus = _classes(numbered).filter(~F.col("kept")).select("row")
    return numbered.join(surplus, "row", "left_anti").select("doc.*")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
