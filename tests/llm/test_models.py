import math
import random
import zlib
from collections import Counter

from dayledger.llm.language_model import score_texts
from dayledger.llm.quality import drop_poor, score_quality
from dayledger.llm.toxicity import drop_toxic, score_toxicity
from texts import ODD, documents, sentence

LABELS = "doc_id bigint, quality int, toxic int, text string"


def labelled(spark, spoil):
    """Made-up texts, every third one spoilt, with odd texts after them."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(20, 150)) for _ in range(450)]
    texts = [spoil(rng, t) if k % 3 == 0 else t for k, t in enumerate(texts)]
    labels = [(k + 1, int(k % 3 != 0), int(k % 3 == 0), "x") for k in range(len(texts))]
    return documents(spark, texts + ODD), spark.createDataFrame([*labels, (9999, None, None, None)], LABELS)


def accuracy(rows, bad):
    own = [r for r in rows if r.held_out and r.doc_id <= 450]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    return sum((r.predicted == bad) == ((r.doc_id - 1) % 3 == 0) for r in own) / len(own)


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda rng, t: t.replace(" ", " | "))
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and accuracy(rows, bad=0) > 0.95
    kept = drop_poor(docs, labels)
    assert kept.schema == docs.schema and kept.count() == sum(r.predicted for r in rows)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark):
    def insult(rng, text):
        words = text.split()
        for _ in range(3):  # made-up insults that share a beginning
            words.insert(rng.randrange(len(words)), "zwix" + sentence(rng, 1))
        return " ".join(words)

    docs, labels = labelled(spark, insult)
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and accuracy(rows, bad=1) > 0.95
    kept = drop_toxic(docs, labels)
    assert kept.schema == docs.schema and kept.count() == sum(1 - r.predicted for r in rows)
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_long_texts_teach_toxicity(spark):
    def insult(rng, text):
        words = text.split()
        for _ in range(1 + len(words) // 50):  # made-up insults that share a beginning
            words.insert(rng.randrange(len(words)), "zwix" + sentence(rng, 1))
        return " ".join(words)

    rng = random.Random(8)
    texts = [sentence(rng, 5000) for _ in range(60)]
    texts = [insult(rng, t) if k % 3 == 0 else t for k, t in enumerate(texts)]
    assert min(map(len, texts)) > 20_000
    labels = spark.createDataFrame([(k + 1, 1, int(k % 3 == 0), "x") for k in range(60)], LABELS)
    rows = score_toxicity(documents(spark, texts), labels).collect()
    assert sum(r.predicted == ((r.doc_id - 1) % 3 == 0) for r in rows) >= 57


def test_language_model(spark):
    rng = random.Random(5)
    texts = [*ODD, *[sentence(rng, 200) for _ in range(40)], "".join(chr(rng.randint(33, 126)) for _ in range(900))]
    words = {k + 1: [*(t or "").lower().split(), ""] for k, t in enumerate(texts) if k != 5}
    docs = documents(spark, texts).filter("doc_id <> 6")
    counts = Counter(w for k, own in words.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in own)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    assert rows.keys() == words.keys()
    for k, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9) and rows[k].score < 0
    cost = {k: -rows[k].score / max(len(texts[k - 1] or ""), 1) for k in rows if k > len(ODD)}
    assert max(cost, key=cost.get) == len(texts)  # noise costs most for each character
    assert score_texts(docs.limit(0)).count() == 0


def test_rare_contexts_keep_their_estimates(spark):
    rng = random.Random(6)
    sign = "<#@!%>"  # made up; a few dozen in over a million bytes
    texts = [sentence(rng, 20_000) for _ in range(12)] + [sign * 4] * 12
    rows = score_texts(documents(spark, texts)).filter("doc_id > 12").collect()
    assert len(rows) == 12 and any(r.held_out for r in rows)
    assert all(r.score > -0.5 * len(sign * 4) for r in rows)
