"""Score texts by context-tree weighting over bytes, beside a unigram word model.

The byte model splits every byte into eight binary choices.  For each choice, contexts of zero
to ``DEPTH`` preceding bytes keep Krichevsky-Trofimov estimates, and context-tree weighting
mixes all depths by how well each explained the training texts.  Only choices that occur are
kept, and all contexts that share their latest bytes are mixed in one task, so the tree grows
with the texts.  The result is a table with the log probability of every run of bytes.

Texts are scored in slices: each slice has the runs of bytes in it joined with that table, and
then travels with them to one task, where scoring a byte is a lookup.

The word model needs every word's count in the training texts.  The most frequent words travel
to all tasks (their share of all tokens bounds their number); rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.text import LOWER, chunks, hashes, tokens, utf8, whitespace_classes, whole_groups
from dayledger.session import new_work_dir, read_table

DEPTH = 5
# A context has its own estimates if it precedes so many bytes; others share those of one less deep.
LEAST = 2
# Contexts up to this depth are mixed on the driver; their number is bounded by that of two bytes.
TOP = 2
# Bytes of text that share one table of their runs.
SLICE_BYTES = 1 << 26
# A word is sent to all tasks if it makes up at least one in so many tokens.
FREQUENT_SHARE = 1 << 20
FOLDS, HELD_OUT_FOLD = 7, 2
WORD, GRAM, TEXT = 0, 1, 2

GATHERED = "kind tinyint, slice bigint, doc_id bigint, text string, code bigint, n bigint"
SCORES = ("row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, "
          "code bigint, n bigint")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the training texts."""
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD


def _summed(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sum of their counts (or their number)."""
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
    at = np.flatnonzero(np.concatenate([[len(codes) > 0], codes[1:] != codes[:-1]])[:len(codes)])
    if counts is None:
        return codes[at], np.diff(np.append(at, len(codes)))
    return codes[at], np.add.reduceat(counts, at) if len(at) else counts


class Tally:
    """Counts of codes, merged whenever many have been added."""

    def __init__(self, most: int = 1 << 20):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, self.most = 0, most

    def add(self, codes: np.ndarray, weight: int = 1) -> None:
        codes, counts = _summed(codes)
        self.parts.append((codes, counts * weight))
        self.size += len(self.parts[-1][0])
        if self.size > self.most:
            self.parts = [self.merged()]
            self.size = len(self.parts[0][0])
            self.most = max(self.most, 2 * self.size)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return _summed(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))


def spaced(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts apart by ``DEPTH`` zero bytes, and the places of their bytes and one end each."""
    n = len(edges) - 1
    shift = DEPTH * (1 + np.arange(n))
    out = np.zeros(len(data) + DEPTH * (n + 1), np.uint8)
    out[np.arange(len(data)) + np.repeat(shift, np.diff(edges))] = data
    sizes = np.diff(edges) + 1
    return out, np.arange(int(sizes.sum())) + np.repeat(shift - np.arange(n), sizes)


def grams(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each byte and end of all texts (lowest) with the ``DEPTH`` bytes before it, the latest lowest."""
    apart, at = spaced(data, edges)
    code = np.zeros(len(at), np.int64)
    for back in range(DEPTH, -1, -1):
        code = (code << 8) | apart[at - back]
    return code


def _rows(kind: int, number: int, size: int, **columns) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "text": pa.string(), "code": pa.int64(), "n": pa.int64()}
    return pa.record_batch({"kind": np.full(size, kind, np.int8), "slice": np.full(size, number, np.int64)} | {
        name: columns.get(name, pa.nulls(size, of)) for name, of in types.items()})


def _counted(kind: int, number: int, tally: Tally) -> Iterator[pa.RecordBatch]:
    codes, counts = tally.merged()
    for at in range(0, len(codes), 100_000):
        part = slice(at, at + 100_000)
        yield _rows(kind, number, len(codes[part]), code=codes[part], n=counts[part].astype(np.int64))


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All texts with the number of their slice, the runs of bytes in each slice, and all words.

    Only texts that teach count; a run that no such text has is there with a count of 0.
    """
    classes, words, runs = whitespace_classes(), Tally(), Tally()
    number, size = TaskContext.get().partitionId() << 32, 0
    for batch in chunks(batches):
        if size >= SLICE_BYTES:
            yield from _counted(GRAM, number, runs)
            number, size, runs = number + 1, 0, Tally()
        yield _rows(TEXT, number, len(batch), doc_id=batch.column("doc_id"), text=batch.column("text"))
        teaches = batch.column("teaches").to_numpy(False)
        for weight in (0, 1):
            data, edges = utf8(batch.column("text").filter(pa.array(teaches == weight)))
            data = LOWER[data]
            size += len(data)
            runs.add(grams(data, edges), weight)
            if weight:
                start, end, _ = tokens(data, edges, classes)
                words.add(hashes(data, start, end).view(np.int64))
    yield from _counted(GRAM, number, runs)
    yield from _counted(WORD, number, words)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function, for x of at least one half."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
    x = x + 4
    return (x - 0.5) * np.log(x) - x + 0.918938533204672742 + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _log_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a zeros and b ones."""
    return _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)


class Level:
    """The binary choices that follow contexts of one depth, from counted runs of bytes.

    A choice's key is its context and, lowest, its number among a byte's 255.  ``at`` finds the
    eight choices of each run, ``bits`` tells how they end.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray, depth: int):
        self.depth, step, byte = depth, np.arange(8), (codes & 255)[:, None]
        self.bits = (byte >> (7 - step)) & 1
        context = (codes >> 8) & ((1 << 8 * depth) - 1)
        keys = (context[:, None] << 8) | ((1 << step) - 1 + (byte >> (8 - step)))
        self.keys, at = np.unique(keys.ravel(), return_inverse=True)
        self.at = at.reshape(-1, 8)
        self.counts = np.stack([np.bincount(at, (n[:, None] * (self.bits == bit)).ravel(), len(self.keys))
                                for bit in (0, 1)])
        self.kept = np.zeros(len(self.keys), bool)
        self.kept[self.at] = (self.counts.sum(axis=0)[self.at[:, 0]] >= LEAST)[:, None]
        # What deeper contexts leave over, and how well they explain the rest.
        self.rest, self.below = self.counts.copy(), np.zeros(len(self.keys))

    def add(self, keys: np.ndarray, weighted: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> None:
        """Take in the choices of contexts one byte deeper."""
        at = np.searchsorted(self.keys, keys & ((1 << 8 * (self.depth + 1)) - 1))
        self.below += np.bincount(at, weighted, len(self.keys))
        self.rest -= [np.bincount(at, x, len(self.keys)) for x in (zeros, ones)]

    def weigh(self) -> tuple[np.ndarray, ...]:
        """Weigh each context against deeper ones; returns what the level above adds."""
        weighted, self.stop = _log_estimate(*self.counts), np.ones(len(self.keys))
        if self.depth < DEPTH:
            own = weighted - np.log(2)
            weighted = np.logaddexp(own, self.below + _log_estimate(*self.rest) - np.log(2))
            self.stop = np.exp(own - weighted)
        return self.keys[self.kept], weighted[self.kept], *self.counts[:, self.kept]

    def mix(self, keys: np.ndarray, known: np.ndarray, left: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, ...]:
        """Mix in the level above; returns keys, sums so far, weights left and chances of a 1."""
        at = np.searchsorted(keys, self.keys & ((1 << 8 * self.depth) - 1)) if self.depth else np.zeros(len(self.keys), int)
        known = known[at] + left[at] * self.stop * (self.counts[1] + 0.5) / (self.counts.sum(axis=0) + 1)
        left = left[at] * (1 - self.stop)
        mixed = known + left * (self.rest[1] + 0.5) / (self.rest.sum(axis=0) + 1)
        return self.keys, known, left, np.where(self.kept, mixed, one[at])


def _weighed(codes: np.ndarray, n: np.ndarray, depths: range, deeper: tuple[np.ndarray, ...] | None = None
             ) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Levels of the given depths, and what the level above the first one adds."""
    levels = [Level(codes, n, depth) for depth in depths]
    for level in reversed(levels):
        if deeper:
            level.add(*deeper)
        deeper = level.weigh()
    return levels, deeper


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Level]]:
    for table in whole_groups(batches, "subtree"):
        codes = table.column("code").to_numpy()
        yield codes, *_weighed(codes, table.column("n").to_numpy(), range(TOP + 1, DEPTH + 1))


def _evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, (keys, *sums) in _subtrees(batches):
        yield pa.record_batch([keys & ((1 << 8 * (TOP + 1)) - 1), *sums], names=["key", "weighted", "zeros", "ones"])


def _logs(top: tuple[np.ndarray, ...]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, levels, _ in _subtrees(batches):
            mixed = top
            for level in levels:
                mixed = level.mix(*mixed)
            one = mixed[-1][level.at]
            logs = np.log10(np.where(level.bits, one, 1 - one)).sum(axis=1)
            yield pa.record_batch({"code": codes, "log": logs.astype(np.float32)})
    return run


def gram_logs(counts: DataFrame) -> DataFrame:
    """``code`` and ``log``, the log10 probability of a run's last byte after those before it.

    ``counts`` has the ``code`` of each run of DEPTH + 1 bytes once, and its count ``n``.
    """
    latest = (1 << 8 * (TOP + 1)) - 1
    subtrees = (counts.select(F.shiftright("code", 8).bitwiseAND(latest).alias("subtree"), "code", "n")
                .repartition("subtree").sortWithinPartitions("subtree"))
    deeper = (subtrees.mapInArrow(_evidence, "key bigint, weighted double, zeros double, ones double")
              .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("weighted", "zeros", "ones")]).toArrow())
    short = counts.groupBy(F.col("code").bitwiseAND(latest).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    levels, _ = _weighed(short.column("code").to_numpy(), short.column("n").to_numpy(), range(TOP + 1),
                         tuple(c.to_numpy() for c in deeper.columns))
    mixed = np.zeros(1, np.int64), np.zeros(1), np.ones(1), np.full(1, 0.5)
    for level in levels:
        mixed = level.mix(*mixed)
    return subtrees.mapInArrow(_logs(mixed), "code bigint, log float")


class GramLogs:
    """Log probabilities of the runs of bytes in one slice.

    All runs asked for are known, so a slot that one run alone hashes to needs no key.  Runs that
    share a slot go on to a further, smaller table.
    """

    def __init__(self, codes: np.ndarray, logs: np.ndarray):
        self.tables, rng = [], np.random.default_rng(8)
        while len(codes):
            factor = rng.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            shift = np.uint64(61 - len(codes).bit_length())
            slot = self._slots(codes, factor, shift)
            table = np.full(1 << (64 - int(shift)), np.nan, np.float32)
            shared = np.bincount(slot)[slot] > 1
            table[slot[~shared]] = logs[~shared]
            self.tables.append((factor, shift, table))
            codes, logs = codes[shared], logs[shared]

    @staticmethod
    def _slots(codes: np.ndarray, factor: np.uint64, shift: np.uint64) -> np.ndarray:
        return ((codes.view(np.uint64) * factor) >> shift).view(np.int64)

    def scores(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, with its end."""
        codes = grams(data, edges)
        logs, left = np.full(len(codes), np.nan), np.arange(len(codes))
        for factor, shift, table in self.tables:
            logs[left] = table[self._slots(codes[left], factor, shift)]
            left = left[np.isnan(logs[left])]
        return np.add.reduceat(logs, edges[:-1] + np.arange(len(edges) - 1))


def _with_logs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, GramLogs]]:
    """Texts with the table of their slice, whose rows come before them."""
    number, parts, logs = None, [], None
    for batch in batches:
        edges = np.flatnonzero(np.diff(batch.column("slice").to_numpy(), prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            part = batch.slice(int(start), int(end - start))
            if part.column("slice")[0].as_py() != number:
                number, parts, logs = part.column("slice")[0].as_py(), [], None
            runs = part.filter(part.column("code").is_valid())
            if len(runs):
                parts.append([runs.column(c).to_numpy() for c in ("code", "log")])
            texts = part.filter(part.column("code").is_null())
            if len(texts):
                logs = logs or GramLogs(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                parts = []
                yield from ((text, logs) for text in chunks([texts]))


def _score(words: np.ndarray, counts: np.ndarray, ends: int):
    """Score documents; rows with a ``code`` hold words whose counts are still to be joined."""
    logs = np.log10(counts + 1.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = whitespace_classes()
        for batch, logs_here in _with_logs(batches):
            data, edges = utf8(batch.column("text"))
            data = LOWER[data]
            start, end, first = tokens(data, edges, classes)
            codes, size = hashes(data, start, end).view(np.int64), np.diff(first)
            at = np.minimum(np.searchsorted(words, codes), max(len(words) - 1, 0))
            frequent = words[at] == codes if len(words) else np.zeros(len(codes), bool)
            owner = np.repeat(np.arange(len(size)), size)
            base = np.bincount(owner[frequent], logs[at[frequent]], len(size)) + np.log10(ends + 1)
            known = np.bincount(owner[frequent], minlength=len(size)) + (ends > 0)
            rows = batch.column("row").to_numpy()
            nothing = pa.nulls(len(size), pa.int64())
            yield pa.record_batch({
                "row": rows, "doc_id": batch.column("doc_id"), "n_tokens": size + 1, "n_known": known,
                "base": base, "score": logs_here.scores(data, edges), "code": nothing, "n": nothing})
            owner, codes = owner[~frequent], codes[~frequent]
            order = np.lexsort((codes, owner))
            owner, codes = owner[order], codes[order]
            new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(codes, prepend=0) != 0))
            nothing = pa.nulls(len(new), pa.int64())
            yield pa.record_batch({
                "row": rows[owner[new]], "doc_id": nothing, "n_tokens": nothing, "n_known": nothing,
                "base": pa.nulls(len(new), pa.float64()), "score": pa.nulls(len(new), pa.float64()),
                "code": codes[new], "n": np.diff(np.append(new, len(owner)))})
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text under both models, learnt from the texts that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under the smoothed unigram word
    model), and ``score`` (that of the byte model).  A-Z count as lower case.  A
    null text is empty.  Repeated rows are scored one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    stored = new_work_dir(spark, "language-model")
    teaches = F.coalesce(~held_out(F.col("doc_id")), F.lit(False))
    (docs.select("doc_id", "text", teaches.cast("int").alias("teaches")).mapInArrow(_gather, GATHERED)
     .write.option("compression", "zstd").parquet(f"{stored}/gathered"))
    gathered = spark.read.schema(GATHERED).parquet(f"{stored}/gathered")
    (gathered.filter(F.col("kind") != TEXT).groupBy("kind", "code").agg(F.sum("n").alias("n"))
     .write.option("compression", "zstd").parquet(f"{stored}/counts"))
    counts = spark.read.schema("kind tinyint, code bigint, n bigint").parquet(f"{stored}/counts")
    words = counts.filter(F.col("kind") == WORD).select("code", "n")
    texts = gathered.filter(F.col("kind") == TEXT).select("slice", "doc_id", "text")
    ends = texts.filter(~held_out(F.col("doc_id"))).count()
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = size["n"] + ends, size["distinct"] + (ends > 0)
    is_frequent = F.col("n") * FREQUENT_SHARE >= total
    frequent = words.filter(is_frequent).toArrow().sort_by("code")
    logs = gram_logs(counts.filter(F.col("kind") == GRAM).select("code", "n"))
    runs = gathered.filter(F.col("kind") == GRAM).select("slice", "code").join(logs, "code")
    (texts.withColumn("row", F.monotonically_increasing_id()).unionByName(runs, allowMissingColumns=True)
     .repartition("slice").sortWithinPartitions("slice", F.col("row").asc_nulls_first())
     .mapInArrow(_score(frequent.column("code").to_numpy(), frequent.column("n").to_numpy(), ends), SCORES)
     .write.option("compression", "zstd").parquet(f"{stored}/scores"))
    scores = spark.read.schema(SCORES).parquet(f"{stored}/scores")
    rare = (scores.filter("code IS NOT NULL").select("row", "code", F.col("n").alias("times"))
            .join(words.filter(~is_frequent), "code")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"),
                                F.sum("times").alias("more_known")))
    more = F.coalesce("more", F.lit(0.0))
    return (scores.filter("code IS NULL").drop("code", "n").join(rare, "row", "left")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1) if total else 1.0)))
                    .alias("base_score"), "score"))


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, folder, "documents"))
