"""Concatenate tokenised documents and cut the stream into fixed-length sequences.

Every document's ids are followed by an end id.  A first pass tokenises and gives each
document its offset inside its partition; the partitions' totals, summed up in order, turn
these into offsets in one global stream.  A second pass cuts every document where windows of
``length`` ids end.  Only the last sequence can be short, so padding is below one window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dayledger.llm.text import chunks, hashes, utf8
from dayledger.session import new_work_dir, read_table

SEQUENCE_LENGTH = 4096
END_ID = 2
CACHED_WORDS = 2_000_000
TOKENISED_BYTES = 1 << 22

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                "doc_tokens bigint, sequence_id bigint, offset bigint")


class WordTokenizer:
    """Token ids of texts, computed once for each distinct word.

    This kind of vocabulary first cuts a text into runs of letters, single digits and runs of
    other characters, and drops white space.  So a text's ids are the ids of its parts in a
    row, when it is cut at white space and between an ASCII letter and a plain punctuation mark.
    Parts are remembered by their 64-bit hash; ``cached`` bounds their number.
    """

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cached = cached
        self._forget()
        self.kinds = np.full(256, 3, np.uint8)
        self.kinds[[0x20, 0x0A]] = 0
        self.kinds[[*range(65, 91), *range(97, 123)]] = 1
        self.kinds[list(b".,;:!?()")] = 2
        self.cuts = np.zeros((4, 4), bool)
        self.cuts[0, 1:] = self.cuts[1:, 0] = self.cuts[1, 2] = self.cuts[2, 1] = True

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        """Add words that are not known yet; ``codes`` are their hashes, in ascending order."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        owner = np.searchsorted(ends, np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0], "right")
        sizes = np.bincount(owner, minlength=len(words))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, codes)
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        self.known = np.insert(self.known, at, codes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start; a null is empty."""
        data, edges = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), edges
        kinds = self.kinds[data]
        new = np.ones(len(data), bool)
        new[1:] = self.cuts[kinds[:-1], kinds[1:]]
        new[edges[:-1][edges[:-1] < len(data)]] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(data))
        kept = kinds[start] != 0
        start, end = start[kept], end[kept]
        codes, first, which = np.unique(hashes(data, start, end), return_index=True,
                                        return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, codes), max(len(self.known) - 1, 0))
        fresh = self.known[at] != codes if len(self.known) else np.ones(len(codes), bool)
        if len(self.known) + fresh.sum() > self.cached:
            self._forget()
            fresh[:] = True
        if fresh.any():
            raw = data.tobytes()
            self._learn(codes[fresh], [raw[a:b].decode() for a, b in zip(
                start[first[fresh]].tolist(), end[first[fresh]].tolist(), strict=True)])
        at = np.searchsorted(self.known, codes)
        sizes = self.sizes[at][which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at][which] - ends[:-1], sizes)]
        return ids, ends[np.searchsorted(start, edges)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it has learnt."""
    return WordTokenizer(path)


def _tokenise(path: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before = _tokenizer(path), 0
        for batch in chunks(batches, limit=TOKENISED_BYTES):
            ids, edges = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, edges[1:], end_id).astype("<u4").tobytes()
            edges = edges + np.arange(len(edges))
            sizes = np.diff(edges)
            ends = before + edges[1:]
            yield pa.record_batch({
                "part": batch.column("part"), "doc_id": batch.column("doc_id"),
                "before": ends - sizes, "n": sizes,
                "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(
                    edges[:-1].tolist(), edges[1:].tolist(), strict=True)], pa.binary())})
            before = int(ends[-1])
    return run


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            out: list[tuple] = []
            for doc, at, ids in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("at").to_pylist(), batch.column("ids"), strict=True):
                data = memoryview(ids.as_buffer())
                n, start = len(data) // 4, 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    crc = zlib.crc32(data[4 * start:4 * (start + size)])
                    out.append((doc, start, size, crc, n, sequence, offset))
                    start += size
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)
    return run


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document inside a sequence of ``length`` ids.

    A null or empty text is a document of the end id alone.  Repeated rows are packed as often
    as they occur.  Columns other than ``doc_id`` and ``text`` are ignored; no rows give none.
    """
    spark = docs.sparkSession
    stored = new_work_dir(spark, "packing")
    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                 F.spark_partition_id().alias("part"))
     .mapInArrow(_tokenise(tokenizer_path, end_id),
                 "part int, doc_id bigint, before bigint, n bigint, ids binary")
     .write.option("compression", "zstd").parquet(stored))
    tokenised = spark.read.parquet(stored)
    # One row per partition of the first pass: as many as it had tasks.
    totals = tokenised.groupBy("part").agg(F.sum("n").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    return (tokenised.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("at"), "ids")
            .mapInArrow(_cut(length), PIECE_SCHEMA))


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into training sequences."""
    return pack(read_table(spark, folder, "documents"), default_tokenizer())
