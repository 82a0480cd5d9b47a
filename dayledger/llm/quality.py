"""Score the quality of documents: pooled random-indexing vectors and a small network.

Every word has a fixed random index vector; a word's own vector adds up the index vectors of
the words around it in all documents.  Words share a fixed number of hashed rows, so the table
has the same size for any corpus.  A document is the mean of its words' vectors.  A two-layer
network learns the labels from that, and a temperature, fitted on labelled documents that did
not train it, turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.labelled import held_out, training_sample
from dayledger.llm.text import chunks, hashes, letter_classes, tokens, utf8
from dayledger.session import new_work_dir, read_table

ROWS, WIDTH, REACH = 8192, 32, 2
# Row of a word that repeats the word before it, and of the gap between two documents.
REPEATED, GAP = 0, ROWS
HIDDEN = 16
# Labelled documents of each class that the network learns from, at most.
SAMPLE = 20_000
KEPT_FROM = 0.3


def _index_vectors(seed: int = 11) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1; the gap's is zero."""
    vectors = np.random.default_rng(seed).choice(
        np.array([-1, 0, 1], np.float32), (ROWS + 1, WIDTH), p=[0.1, 0.8, 0.1])
    vectors[GAP] = 0
    return vectors


def _word_rows(column: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data, edges = utf8(column)
    start, end, first = tokens(data, edges, classes)
    codes = hashes(data, start, end)
    rows = (codes % np.uint64(ROWS - 1)).astype(np.int64) + 1
    repeats = np.zeros(len(codes), bool)
    repeats[1:] = codes[1:] == codes[:-1]
    repeats[first[:-1][first[:-1] < len(codes)]] = False
    rows[repeats] = REPEATED
    return rows, first


def _context_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, classes = _index_vectors(), letter_classes()
    sums, counts = np.zeros((ROWS + 1, WIDTH)), np.zeros(ROWS + 1, np.int64)
    for batch in chunks(batches):
        rows, first = _word_rows(batch.column("text"), classes)
        rows = np.concatenate([np.full(REACH, GAP), np.insert(rows, np.repeat(first[1:], REACH), GAP)])
        near = index[rows]
        around = near.copy()
        for k in range(1, REACH + 1):
            around[k:] += near[:-k]
            around[:-k] += near[k:]
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        present, at = np.unique(rows[order], return_index=True)
        sums[present] += np.add.reduceat(around[order], at, axis=0)
        counts += np.bincount(rows, minlength=ROWS + 1)
    kept = np.flatnonzero(counts[:ROWS])
    yield pa.record_batch({"row": kept, "n": counts[kept]} | {
        f"v{k}": sums[kept, k].astype(np.int64) for k in range(WIDTH)})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One unit vector for each hashed row of words, from the contexts in all documents."""
    columns = ["n", *[f"v{k}" for k in range(WIDTH)]]
    table = (docs.select("text").mapInArrow(_context_sums, ", ".join(f"{c} bigint" for c in ["row", *columns]))
             .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    found = table[columns[1:]].to_numpy(np.float64)
    vectors[table["row"].to_numpy(int)] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean of the vectors of each text's words; zeros for a text without words."""
    rows, first = _word_rows(texts, letter_classes())
    counts = np.diff(first)
    pooled = np.zeros((len(counts), WIDTH), np.float32)
    if len(rows):
        pooled[counts > 0] = np.add.reduceat(vectors[rows], first[:-1][counts > 0], axis=0)
    return pooled / np.maximum(counts, 1)[:, None].astype(np.float32)


def _pool(vectors: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "pooled": pa.array(
                [x.tobytes() for x in pool(batch.column("text"), vectors)], pa.binary())})
    return run


class Network:
    """Inputs, a layer of tanh units and one logistic output, with a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = HIDDEN, steps: int = 600, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, x.shape[1]**-0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        later = rng.random(len(x)) < 0.2
        if len(np.unique(y[~later])) < 2 or len(np.unique(y[later])) < 2:
            later[:] = False
        self._train((x[~later] - self.mean) / self.scale, y[~later], steps)
        if later.any():
            self._calibrate(self.logits(x[later]), y[later])

    def _train(self, x: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.02, decay: float = 1e-4) -> None:
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            a, b, c, d = self.weights
            hidden = np.tanh(x @ a + b)
            error = (1 / (1 + np.exp(-(hidden @ c + d))) - y) / len(y)
            back = error[:, None] * c * (1 - hidden**2)
            slopes = [x.T @ back + decay * a, back.sum(axis=0), hidden.T @ error + decay * c, error.sum(keepdims=True)]
            for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, logits: np.ndarray, y: np.ndarray) -> None:
        choices = np.geomspace(0.5, 8, 60)
        signed = np.where(y == 1, logits, -logits)
        self.temperature = float(choices[np.argmin([np.logaddexp(0, -signed / t).mean() for t in choices])])

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _features(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, WIDTH).astype(np.float64)


def _scores(features: np.ndarray, network: Network | None) -> np.ndarray:
    return network.probabilities(features) if network else np.full(len(features), 0.5)


def _score(network: Network | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": _scores(_features(batch.column("pooled")), network)})
    return run


def _accept(vectors: np.ndarray, network: Network | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = _scores(pool(batch.column("text"), vectors).astype(np.float64), network)
            yield batch.filter(pa.array(scores >= KEPT_FROM))
    return run


def fit_quality(pooled: DataFrame, labels: DataFrame) -> Network | None:
    """A network learnt from a bounded sample of labelled documents; none if a kind is missing."""
    sample = training_sample(pooled, labels, "quality", SAMPLE).select("doc_id", "pooled", "target").toArrow().sort_by("doc_id")
    y = sample.column("target").to_numpy()
    return Network(_features(sample.column("pooled")), y) if len(np.unique(y)) == 2 else None


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of good quality) and ``predicted``.

    Every whole text is scored; a null or empty one is scored by its lack of words.  Only
    ``doc_id`` and ``text`` are read.  Without labels of both kinds every score is 0.5.
    """
    stored = new_work_dir(docs.sparkSession, "quality")
    docs = docs.select("doc_id", "text")
    docs.mapInArrow(_pool(word_vectors(docs)), "doc_id bigint, pooled binary").write.parquet(stored)
    pooled = docs.sparkSession.read.parquet(stored)
    return (pooled.mapInArrow(_score(fit_quality(pooled, labels)), "doc_id bigint, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= KEPT_FROM).cast("int").alias("predicted")))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not predicted to be of poor quality."""
    vectors = word_vectors(docs)
    # The same documents are drawn again from their pooled vectors.
    taught = training_sample(docs.select("doc_id", "text"), labels, "quality", SAMPLE).drop("target")
    network = fit_quality(taught.mapInArrow(_pool(vectors), "doc_id bigint, pooled binary"), labels)
    return docs.mapInArrow(_accept(vectors, network), docs.schema)


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
