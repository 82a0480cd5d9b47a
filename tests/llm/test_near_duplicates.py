import random

from dayledger.llm import near_duplicates as join
from texts import ODD, documents, sentence


def brute_force(texts):
    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[k + 1] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
             for a in sets}
    classes = {}
    for first in sets:
        todo = [] if first in classes else [first]
        while todo:
            at = todo.pop()
            if at not in classes:
                classes[at] = first
                todo += links[at]
    return {k: (classes[k], len(links[k])) for k in sets}


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SETS", 16)  # the largest group then spans several blocks
    monkeypatch.setattr(join, "SMALL_BUCKET", 8)
    rng = random.Random(3)
    texts = [*ODD, "a b c", "A  b\nc"]
    for copies in (1, 1, 2, 3, 60):
        words = sentence(rng, 120).split()
        for _ in range(copies):
            edited = list(words)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = sentence(rng, 1)
            texts.append(" ".join(edited))
    texts += [texts[-1]] * 5
    found = {r.doc_id: (r.class_id, r.links) for r in join.near_duplicates(documents(spark, texts)).collect()}
    assert found == brute_force(texts)
    kept = join.drop_duplicates(documents(spark, texts))
    assert kept.count() == len({c for c, _ in found.values()}) and "lang" in kept.columns
    assert join.near_duplicates(documents(spark, [])).count() == 0


def test_links_grow_with_the_members_of_a_group(spark, monkeypatch):
    """Twice as many near copies store at most about twice as many links, over four times the blocks."""
    monkeypatch.setattr(join, "BLOCK_SETS", 16)
    stored, write = [], join.components
    monkeypatch.setattr(join, "components", lambda links: (stored.append(links.filter("a <> b").count()), write(links))[1])
    rng = random.Random(11)
    words = sentence(rng, 300).split()
    for copies in (100, 200):
        texts = [" ".join([*words[:k], "new", *words[k + 1:]]) for k in range(copies)]
        assert {r.class_id for r in join.near_duplicates(documents(spark, texts)).collect()} == {1}
    few, few_exact, many, many_exact = stored
    assert many <= 2.5 * few and many_exact <= 2.5 * few_exact


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(7)
    text = sentence(rng, 100)
    near = text + " end"
    other = sentence(rng, 100)
    rows = [(3, text)] * 4 + [(2, near)] * 3 + [(None, other)] * 2 + [(9, sentence(rng, 50))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted(map(tuple, join.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(3, 2, 6, 4)] * 4 + [(2, 2, 6, 3)] * 3 + [(None, None, 1, 2)] * 2 + [(9, 9, 0, 1)], key=str)
    assert sorted(map(tuple, join.drop_duplicates(docs).collect()), key=str) == sorted([(2, near), (None, other), rows[-1]], key=str)
