"""Small made-up documents for the tests, among them odd ones."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, score double"
ODD = [None, "", "   \n\t", "one", "ok ok ok ok ok ok", "é\u0301 İstanbul ß 中文。 \x00 end", "x" * 5000]


def sentence(rng: random.Random, n: int) -> str:
    """Invented words, so that no two texts are alike by chance."""
    return " ".join("".join(rng.choice("abcdefgh") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def documents(spark, texts, source="made"):
    """A table of texts with ids from 1 and columns whose names clash with the operators' own."""
    rows = [(k + 1, text, None, source, 0.5) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
