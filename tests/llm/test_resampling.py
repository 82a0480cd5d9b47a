import hashlib
import math
import random
import re
import zlib
from collections import Counter

from dayledger.llm import resampling, sample_sort
from pyspark.sql import functions as F
from texts import ODD, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def feature_buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + pairs]


def brute_force(rows, targets):
    docs = [(doc, *feature_buckets(text)) for doc, text in rows]
    source = Counter(b for _, _, found in docs for b in found)
    target = Counter(b for text in targets for b in feature_buckets(text)[1])
    n, m = sum(source.values()) + 10000, sum(target.values()) + 10000
    gain = [math.floor(1000 * math.log((target[b] + 1) * n / ((source[b] + 1) * m))) for b in range(10000)]
    out = {}
    for doc, words, found in docs:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    able = sorted((d for d in out if out[d][0] >= 20), key=lambda d: (-out[d][3], d))
    for k, doc in enumerate(able[:25 * len(able) // 100]):
        out[doc][4] = k + 1
    return {(doc, *row[1:]) for doc, row in out.items()}


def test_equals_brute_force(spark):
    rng = random.Random(13)
    texts = [*ODD, "Don't STOP-me 2x", *[sentence(rng, rng.randint(1, 60)) for _ in range(80)], "straße É " * 4000]
    targets = [*texts[10:14], None, ""]
    found = resampling.resample(documents(spark, texts), documents(spark, targets))
    assert {tuple(r) for r in found.collect()} == brute_force([(k + 1, t) for k, t in enumerate(texts)], targets)
    assert resampling.resample(documents(spark, []), documents(spark, targets)).count() == 0
    assert resampling.resample(documents(spark, texts), documents(spark, [])).count() == len(texts)


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(5, "a word " * 10)] * 6 + [(None, "b word " * 10)] * 2, "doc_id bigint, text string")
    found = resampling.resample(docs, docs, share=100)
    assert sorted(r["rank"] for r in found.collect()) == list(range(1, 9))


def test_ranks_with_one_key_in_most_rows(spark, monkeypatch):
    monkeypatch.setattr(sample_sort, "SEGMENT_ROWS", 100)
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, -5).otherwise(F.xxhash64("id")).alias("a"), F.col("id").alias("b"), F.lit("x").alias("other"))
    found = sample_sort.ranked(rows, ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 3001))
    assert [(r.a, r.b) for r in found] == sorted((r.a, r.b) for r in found)
