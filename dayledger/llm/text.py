"""Vectorised tokens over Arrow text columns.

Functions here work on one Arrow batch inside a task: they see the UTF-8 bytes of
many documents at once, so a word costs a few array operations and no Python call.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

SPACE, WORD, SYMBOL = 0, 1, 2
_WHITE = [0x20, *range(0x09, 0x0E)]

# Byte to its lower-case form, for A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def whitespace_classes() -> np.ndarray:
    """Byte classes under which everything between white space is one word."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[_WHITE] = SPACE
    return kinds


def letter_classes() -> np.ndarray:
    """Byte classes: letters, digits and all non-ASCII bytes form words, the rest symbols."""
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[_WHITE] = SPACE
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = WORD
    return kinds


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text; a longer text is a slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        at = np.cumsum(sizes + 8) // limit
        edges = np.flatnonzero(np.diff(at, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(int(start), int(end - start))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never cut the rows of one key apart; rows of a key must stand together."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if kept and kept[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        if len(changes):
            yield pa.Table.from_batches([*kept, batch.slice(0, int(changes[-1]))])
            kept = []
        kept.append(batch.slice(int(changes[-1]) if len(changes) else 0))
    if kept:
        yield pa.Table.from_batches(kept)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each starts (one more entry than texts)."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), np.zeros(len(edges), np.int64)
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def tokens(data: np.ndarray, edges: np.ndarray, classes: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes of one class, without white space.

    Returns each run's first byte, its end, and for each text the index of its
    first run (one more entry than texts).
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(edges), np.int64)
    kinds = classes[data]
    new = np.empty(len(data), bool)
    new[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:])
    new[edges[:-1][edges[:-1] < len(data)]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(data))
    kept = kinds[start] != SPACE
    start, end = start[kept], end[kept]
    return start, end, np.searchsorted(start, edges)


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + CHUNK_BYTES // 4)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k:k + 1] = [np.cumprod(table, dtype=np.uint64)]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and each text's first run.

    A text of fewer words, but at least one, has a single run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(edges[-1]) - np.repeat(edges[:-1] - first[:-1], runs)
    ends = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for k in range(width):
        inside = at + k < ends
        out = out * np.uint64(_BASE) + np.where(inside, padded[at + k], np.uint64(k + 1))
    return mix(out), edges
