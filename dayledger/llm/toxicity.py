"""Score toxicity with a small recurrent network that reads every text window by window.

A word enters as a few numbers: how much more often it, and the character groups in it, occur
in toxic documents than in others.  A bidirectional gated recurrent network reads windows of
words, attention pools its states, and one output gives the window's probability.  Windows
overlap by half and cover the whole text; a document is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.labelled import held_out, training_sample
from dayledger.llm.text import LOWER, SPACE, SYMBOL, chunks, hashes, letter_classes, tokens, utf8
from dayledger.session import read_table

WINDOW, STEP = 32, 16
HIDDEN = 8
TABLE = 1 << 17
GROUPS = (3, 4)
# Labelled documents of each class that teach, at most.  A text of over PIECES * PIECE characters
# teaches with so many pieces of this length, spread evenly from its start to its end.
SAMPLE, PIECES, PIECE = 1500, 40, 500
REJECTED_FROM = 0.5
# Documents of each kind added to a feature's counts, so that rare ones say little.
PRIOR = 1.0
INPUTS = 2 + len(GROUPS)


class Words:
    """The words of an Arrow column: distinct ones, and which stands where."""

    def __init__(self, column: pa.Array):
        classes = letter_classes()
        classes[classes == SYMBOL] = SPACE
        data, edges = utf8(column)
        data = LOWER[data]
        start, end, self.first = tokens(data, edges, classes)
        codes, at, self.which = np.unique(hashes(data, start, end), return_index=True, return_inverse=True)
        self.codes = (codes % np.uint64(TABLE)).astype(np.int64)
        self.groups = [self._groups(data, start[at], end[at], n) for n in GROUPS]

    @staticmethod
    def _groups(data: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of all runs of n bytes in each word, with one mark before and after it."""
        sizes = end - start + 2
        first = np.cumsum(sizes) - sizes
        spelt = np.full(int(sizes.sum()) + n, 1, np.uint64)
        inside = np.arange(int((end - start).sum())) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
        spelt[np.repeat(first + 1, end - start) + inside] = data[np.repeat(start, end - start) + inside]
        code = np.zeros(len(spelt) - n, np.uint64)
        for k in range(n):
            code = code * np.uint64(0x100000001B3) + spelt[k:len(spelt) - n + k]
        rows = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)).astype(np.int64)
        # A word shorter than a group keeps its first run, which reaches into the next word: blank it.
        runs = np.maximum(sizes - n + 1, 1)
        at = np.repeat(first - (np.cumsum(runs) - runs), runs) + np.arange(int(runs.sum()))
        taken = rows[at]
        taken[np.repeat(sizes < n, runs)] = 0
        return taken, np.cumsum(runs) - runs


class Evidence:
    """Log odds of words and character groups between toxic and other documents."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        # For words and each group length: documents with a feature, not toxic and toxic.
        seen = np.zeros((1 + len(GROUPS), 2, TABLE))
        for part in chunks([pa.record_batch({"text": texts, "toxic": toxic})]):
            words, kind = Words(part.column("text")), part.column("toxic").to_numpy()
            owner = np.repeat(np.arange(len(kind)), np.diff(words.first))
            self._count(seen[0], owner, words.codes[words.which], kind)
            for table, (rows, first) in zip(seen[1:], words.groups, strict=True):
                sizes = np.diff(np.append(first, len(rows)))[words.which]
                at = np.repeat(first[words.which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
                self._count(table, np.repeat(owner, sizes), rows[at], kind)
        no, yes = (max(int((toxic == k).sum()), 1) for k in (0, 1))
        share = yes / (yes + no)
        odds = np.log((seen[:, 1] + 2 * PRIOR * share) / yes * no / (seen[:, 0] + 2 * PRIOR * (1 - share)))
        odds[1:, 0] = 0
        self.words, *self.groups = odds.astype(np.float32)

    @staticmethod
    def _count(seen: np.ndarray, owner: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> None:
        pairs = np.sort(owner.astype(np.int64) * TABLE + rows)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        for kind in (0, 1):
            seen[kind] += np.bincount(pairs[toxic[pairs // TABLE] == kind] % TABLE, minlength=TABLE)

    def inputs(self, words: Words) -> np.ndarray:
        """One row of numbers for each distinct word, and a last row of zeros for no word."""
        out = np.zeros((len(words.codes) + 1, INPUTS), np.float32)
        if len(words.codes):
            out[:-1, 0] = self.words[words.codes]
            for k, (odds, (rows, first)) in enumerate(zip(self.groups, words.groups, strict=True)):
                out[:-1, k + 1] = np.maximum.reduceat(odds[rows], first)
            out[:-1, -1] = 1
        return out


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct-word numbers of all windows, and the text of each; short ones are filled up."""
    counts = np.diff(words.first)
    each = np.where(counts > 0, np.maximum(-(-(counts - STEP) // STEP), 1), 0)
    owner = np.repeat(np.arange(len(counts)), each)
    start = words.first[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < words.first[owner + 1][:, None]
    padded = np.append(words.which, len(words.codes))
    return np.where(inside, padded[np.minimum(at, len(padded) - 1)], len(words.codes)), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.exp(-x)
    out += 1
    return np.reciprocal(out, out=out)


class Reader:
    """One direction of the gated recurrent network.  Arrays hold a window in each column."""

    def __init__(self, rng: np.random.Generator):
        self.weights = [rng.normal(0, 0.3, (3 * HIDDEN, INPUTS)).astype(np.float32),
                        rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32),
                        np.zeros((3 * HIDDEN, 1), np.float32)]

    def forward(self, inputs: np.ndarray, at: np.ndarray, keep: bool = False):
        """States after each word of windows ``at``, which number the rows of ``inputs``."""
        w, u, b = self.weights
        state = np.zeros((HIDDEN, at.shape[1]), np.float32)
        states, trace = np.empty((len(at), HIDDEN, at.shape[1]), np.float32), []
        for t, words in enumerate(at):
            x, h = w @ inputs.take(words, axis=0).T + b, u @ state
            gates = _sigmoid(x[:2 * HIDDEN] + h[:2 * HIDDEN])
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(x[2 * HIDDEN:] + reset * h[2 * HIDDEN:])
            if keep:
                trace.append((state, update, reset, new, h[2 * HIDDEN:]))
            state = np.add(new, update * (state - new), out=states[t])
        return states, trace

    def backward(self, inputs: np.ndarray, at: np.ndarray, trace: list, slopes: np.ndarray) -> list[np.ndarray]:
        u = self.weights[1]
        dw, du, db = (np.zeros_like(x) for x in self.weights)
        later = np.zeros((HIDDEN, at.shape[1]), np.float32)
        for t in reversed(range(len(at))):
            state, update, reset, new, h = trace[t]
            d = slopes[t] + later
            d_new = d * (1 - update) * (1 - new**2)
            d_update = d * (state - new) * update * (1 - update)
            d_reset = d_new * h * reset * (1 - reset)
            d_x = np.concatenate([d_update, d_reset, d_new])
            d_h = np.concatenate([d_update, d_reset, d_new * reset])
            dw += d_x @ inputs.take(at[t], axis=0)
            du += d_h @ state.T
            db += d_x.sum(axis=1, keepdims=True)
            later = d * update + u.T @ d_h
        return [dw, du, db]


class Network:
    """Two readers, one for each direction, attention over their states and a logistic output."""

    def __init__(self, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.readers = [Reader(rng), Reader(rng)]
        self.attention = rng.normal(0, 0.3, 2 * HIDDEN).astype(np.float32)
        self.output = rng.normal(0, 0.3, 2 * HIDDEN).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _pooled(self, inputs: np.ndarray, at: np.ndarray, keep: bool = False):
        ahead, trace_a = self.readers[0].forward(inputs, at, keep)
        back, trace_b = self.readers[1].forward(inputs, at[::-1], keep)
        a, b = self.attention[:HIDDEN], self.attention[HIDDEN:]
        share = np.exp(np.clip(a @ ahead + b @ back[::-1], -30, 30))
        share /= share.sum(axis=0)
        pooled = np.concatenate([(share[:, None] * ahead).sum(axis=0), (share[::-1, None] * back).sum(axis=0)])
        return pooled, share, (ahead, back), (trace_a, trace_b)

    def logits(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One output for each window, a row of ``at``; ``inputs`` has a row for each distinct word."""
        parts = [np.zeros(0, np.float32)]
        for k in range(0, len(at), 2048):
            parts.append(self.output @ self._pooled(inputs, np.ascontiguousarray(at[k:k + 2048].T))[0] + self.bias)
        return np.concatenate(parts)

    def slopes(self, inputs: np.ndarray, at: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Derivatives of the mean log loss by all weights, in the order of ``weights``."""
        at = np.ascontiguousarray(at.T)
        pooled, share, (ahead, back), traces = self._pooled(inputs, at, True)
        error = ((_sigmoid(self.output @ pooled + self.bias) - y) / len(y)).astype(np.float32)
        states = np.concatenate([ahead, back[::-1]], axis=1)
        d_pooled = self.output[:, None] * error
        d_share = (d_pooled * states).sum(axis=1)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        d_states = share[:, None] * d_pooled + d_score[:, None] * self.attention[:, None]
        ahead = self.readers[0].backward(inputs, at, traces[0], d_states[:, :HIDDEN])
        back = self.readers[1].backward(inputs, at[::-1], traces[1], d_states[::-1, HIDDEN:])
        return [*ahead, *back, np.einsum("tn,thn->h", d_score, states), pooled @ error, error.sum(keepdims=True)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.readers[0].weights, *self.readers[1].weights, self.attention, self.output, self.bias]


def _worst(logits: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The highest output among each text's windows; minus infinity for a text without words."""
    worst = np.full(n, -np.inf)
    np.maximum.at(worst, owner, logits)
    return worst


def _prepared(texts: pa.Array, evidence: Evidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of the words of all texts, the windows over them and the text of each window."""
    parts, words_before, texts_before = [], 0, 0
    for part in chunks([pa.record_batch({"text": texts})]):
        words = Words(part.column("text"))
        at, owner = windows(words)
        parts.append((evidence.inputs(words), (at + words_before).astype(np.int32), owner + texts_before))
        words_before += len(words.codes) + 1
        texts_before += len(part)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 4, steps: int = 50, seed: int = 2
          ) -> tuple[Evidence, Network]:
    """Fit evidence on one half of the texts and the network on the other.

    A label holds for a whole text, so each round learns from the window of every text that
    looks worst so far, and from one more window drawn from each text that is not toxic.
    """
    rng = np.random.default_rng(seed)
    half = rng.permutation(len(toxic)) % 2 == 0
    evidence = Evidence(texts.filter(pa.array(half)), toxic[half])
    y = toxic[~half]
    inputs, at, owner = _prepared(texts.filter(pa.array(~half)), evidence)
    network = Network()
    looks = sum(inputs[:, k][at].max(axis=1) for k in range(INPUTS - 1))
    moments = [[np.zeros_like(w) for w in network.weights] for _ in range(2)]
    step = 0
    for _ in range(rounds):
        order = np.lexsort((looks, owner))
        chosen = order[np.append(owner[order][1:] != owner[order][:-1], True)] if len(order) else order
        drawn = rng.permutation(np.flatnonzero(y[owner] == 0))[:len(chosen)]
        chosen = np.concatenate([chosen, drawn])
        for _ in range(steps):
            part = rng.choice(chosen, min(512, len(chosen)), replace=False)
            step += 1
            for w, g, m, v in zip(network.weights, network.slopes(inputs, at[part], y[owner[part]]),
                                  *moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        looks = network.logits(inputs, at)
    # Learn from everything at last: the network knows how to weigh evidence by now.
    return Evidence(texts, toxic), network


def _scores(texts: pa.Array, evidence: Evidence | None, network: Network | None) -> np.ndarray:
    """Probability of each text's worst window; 0 for a text without words, or without a model."""
    if network is None:
        return np.zeros(len(texts))
    words = Words(texts)
    at, owner = windows(words)
    worst = _worst(network.logits(evidence.inputs(words), at), owner, len(texts))
    return _sigmoid(np.clip(worst, -50, 50)) * np.isfinite(worst)


def _score(*model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": _scores(batch.column("text"), *model)})
    return run


def _accept(*model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(_scores(batch.column("text"), *model) < REJECTED_FROM))
    return run


def _lesson(text: Column) -> Column:
    """The text, or pieces from all over a long one, without the words that their ends cut."""
    size = F.length(text)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda k: F.regexp_replace(F.substring(
        text, (k * (size - PIECE) / (PIECES - 1)).cast("int") + 1, F.lit(PIECE)), r"^\S*\s|\s\S*$", " "))
    return F.when(size > PIECES * PIECE, F.array_join(pieces, " ")).otherwise(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Evidence | None, Network | None]:
    """A model learnt from a bounded sample of labelled documents; none if a kind is missing."""
    sample = (training_sample(docs.select("doc_id", "text"), labels, "toxic", SAMPLE)
              .select("doc_id", _lesson(F.col("text")).alias("text"), "target").toArrow().sort_by("doc_id"))
    toxic = sample.column("target").to_numpy().astype(np.int64)
    if min(np.bincount(toxic, minlength=2)) < 4:
        return None, None
    return train(sample.column("text").combine_chunks(), toxic)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of being toxic) and ``predicted``.

    Every whole text is scored; a text without words scores 0.  Only ``doc_id`` and ``text`` are
    read.  With fewer than four labels of either kind every score is 0.
    """
    model = fit_toxicity(docs, labels)
    return (docs.select("doc_id", "text").mapInArrow(_score(*model), "doc_id bigint, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not predicted to be toxic."""
    return docs.mapInArrow(_accept(*fit_toxicity(docs, labels)), docs.schema)


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
