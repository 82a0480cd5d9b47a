"""Find licence statements by a positional index of rare words.

Licences have templates (the text that they place in files) and short phrases.  The words'
document frequencies over the whole corpus say which of them are the rarest.

A template's postings are its rarest words and their places in it.  Where such a word stands in a
file, the difference of the two places says where the template would begin.  Where most of the rare
words agree on one beginning, give or take a few words, the template has a match: single sentences
may be reworded, added or missing.  It counts if the template's key phrase stands there as well.

A phrase must stand word for word: a file is looked up by the phrase's rarest word, then all the
others are verified from rare to common.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.licence_texts import TEMPLATES, Template
from dayledger.session import read_table

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Phrases that further licences, or full licence texts without their names, contain.
KEY_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "eclipse public license": "epl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
# Summed rarity of the words found at which the score is one half.
HALF_SCORE = 5.0
# A template is looked up by so many words at most (no more than 32), and needs this share of them:
# enough words that those of one reworded sentence, which are rare for that reason, may all differ.
RARE_WORDS, AGREEING = 24, 0.5
# Beginnings are alike if they differ by less than two to this power, in words.
LEEWAY = 4
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; an empty array for none."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def document_counts(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """How many documents hold each given word; the word "" stands for all documents."""
    found = F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, words)))
    return {r["word"]: r["n"] for r in docs.select(F.explode(F.array_append(found, "")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).collect()}


def rare_order(phrase: str, weights: Mapping[str, float]) -> list[int]:
    """The places of a phrase's words, those of the rarest words first."""
    parts = phrase.split()
    return sorted(range(len(parts)), key=lambda k: (-weights[parts[k]], k))


def phrase_places(words: Column, phrase: str, order: Sequence[int]) -> Column:
    """All places, from 0, where a phrase's words stand one after another."""
    parts = phrase.split()

    def followed_by(k: int):
        return lambda at: F.coalesce(F.get(words, at + k) == parts[k], F.lit(False))

    starts = F.transform(words, lambda w, at: F.when(w == parts[order[0]], at - order[0]))
    starts = F.filter(starts, lambda at: at >= 0)
    for k in order[1:]:
        starts = F.filter(starts, followed_by(k))
    return starts


class Lookup:
    """A template's rarest words among those that the corpus holds, and how to find it by them."""

    def __init__(self, template: Template, counts: Mapping[str, int], weights: Mapping[str, float]):
        self.label, self.key = template.label, template.key
        parts = template_words(template)
        key = self.key.split()
        self.key_at = next(k for k in range(len(parts)) if parts[k:k + len(key)] == key)
        self.key_order = rare_order(self.key, weights)
        self.words = sorted({w for w in parts if counts.get(w)}, key=lambda w: (-weights[w], w))[:RARE_WORDS]
        self.needed = math.ceil(AGREEING * RARE_WORDS)
        self.weight = math.fsum(max(weights[w], 0.0) for w in self.words)
        self.postings = [(k, at) for k, word in enumerate(self.words) for at, own in enumerate(parts) if own == word]

    def likely(self, rare: Column) -> Column:
        """Whether a file has enough of the rare words, in any place."""
        return F.size(F.array_intersect(rare, F.array(*map(F.lit, self.words)))) >= self.needed

    def votes(self, words: Column) -> Column:
        """Beginnings (in steps of the leeway) and the rare word that speaks for each, as one number, sorted."""
        postings = F.array(*[F.struct(F.lit(self.words[k]).alias("word"), F.lit(k).alias("k"), F.lit(at).alias("at"))
                             for k, at in self.postings])

        def begins(word: Column, at: Column) -> Column:
            def both(p: Column) -> Column:
                step = F.shiftright(at - p["at"], LEEWAY)
                return F.array(F.shiftleft(step - 1, 5) + p["k"], F.shiftleft(step, 5) + p["k"])
            return F.flatten(F.transform(F.filter(postings, lambda p: p["word"] == word), both))

        places = F.filter(F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
                          lambda x: x["word"].isin(self.words))
        return F.sort_array(F.array_distinct(F.flatten(F.transform(places, lambda x: begins(x["word"], x["at"])))))

    def key_steps(self, words: Column) -> Column:
        """Beginnings at which the key phrase confirms a match."""
        steps = F.transform(phrase_places(words, self.key, self.key_order),
                            lambda at: F.shiftright(at - self.key_at, LEEWAY))
        return F.flatten(F.transform(steps, lambda step: F.array(*[step + k for k in (-2, -1, 0, 1)])))

    def confirmed(self, votes: Column, key_steps: Column) -> Column:
        """Whether enough different words agree on a beginning that the key phrase confirms."""
        agreed = F.filter(votes, lambda vote, k: F.coalesce(
            F.shiftright(F.get(votes, k + self.needed - 1), 5) == F.shiftright(vote, 5), F.lit(False)))
        return F.coalesce(F.arrays_overlap(F.transform(agreed, lambda vote: F.shiftright(vote, 5)), key_steps),
                          F.lit(False))


def template_words(template: Template) -> list[str]:
    return re.sub(SEPARATORS, " ", template.text.lower()).split()


def scan_licenses(docs: DataFrame, base: Mapping[str, str] = BASE_PHRASES, keys: Mapping[str, str] = KEY_PHRASES,
                  templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licence labels and places of every document, over its whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of all base phrases), ``first_word`` and
    ``last_word`` (smallest and largest of these places, words counted from 0; else null),
    ``base_labels``, ``labels`` (those of the key phrases and templates too) and ``score``: 0
    without any label, growing towards 1 with the rarity of the words found.  A null text is empty
    and has empty labels.  Rows are judged one by one, so repeated rows stay.  Only ``doc_id`` and
    ``text`` are read; an empty table gives an empty result.
    """
    phrases = {**keys, **base}
    vocabulary = {w for phrase in [*phrases, *[t.key for t in templates]] for w in phrase.split()}
    vocabulary = sorted(vocabulary.union(*map(template_words, templates)))
    counts = document_counts(docs, vocabulary)
    weights = {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}
    orders = {phrase: rare_order(phrase, weights) for phrase in phrases}
    rarest = {phrase: phrase.split()[order[0]] for phrase, order in orders.items()}
    lookups = [Lookup(t, counts, weights) for t in templates]
    # No file can match a template if the whole corpus lacks most of its words.
    lookups = [lookup for lookup in lookups if len(lookup.words) >= lookup.needed]
    rare_words = sorted({*rarest.values(), *[w for lookup in lookups for w in lookup.words]})
    looked_up = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn(
        "rare", F.array_intersect("words", F.array(*map(F.lit, rare_words))))
    nowhere = F.array().cast("array<int>")
    places = [F.when(F.array_contains("rare", rarest[phrase]), phrase_places(F.col("words"), phrase, orders[phrase]))
              .otherwise(nowhere).alias(f"p{k}") for k, phrase in enumerate(phrases)]
    matches = [F.when(lookup.likely(F.col("rare")), F.struct(
        lookup.votes(F.col("words")).alias("votes"), lookup.key_steps(F.col("words")).alias("steps"))).alias(f"t{k}")
        for k, lookup in enumerate(lookups)]
    found = looked_up.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.when(
        F.size("rare") > 0, F.struct(*places, *matches)).alias("at"))

    present = {phrase: F.coalesce(F.size(F.col(f"at.p{k}")) > 0, F.lit(False)) for k, phrase in enumerate(phrases)}
    confirmed = [lookup.confirmed(F.col(f"at.t{k}.votes"), F.col(f"at.t{k}.steps")) for k, lookup in enumerate(lookups)]
    evidence = [(present[phrase], names[phrase], math.fsum(max(weights[w], 0.0) for w in phrase.split()))
                for names in (base, {p: keys[p] for p in keys if p not in base}) for phrase in names]
    evidence += [(seen, lookup.label, lookup.weight) for seen, lookup in zip(confirmed, lookups, strict=True)]
    judged = found.select("doc_id", "n_words", F.concat(*[
        F.coalesce(F.col(f"at.p{k}"), nowhere) for k, phrase in enumerate(phrases) if phrase in base]).alias("starts"),
        F.array(*[F.when(seen, F.struct(F.lit(label).alias("label"), F.lit(weight).alias("weight")))
                  for seen, label, weight in evidence]).alias("evidence"))

    def labels(seen: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.array_compact(seen["label"]))))

    weight = F.aggregate(F.array_compact(F.col("evidence")["weight"]), F.lit(0.0), lambda total, x: total + x)
    return judged.select(
        "doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        labels(F.slice("evidence", 1, len(base))).alias("base_labels"), labels(F.col("evidence")).alias("labels"),
        (weight / (weight + HALF_SCORE)).alias("score"))


def scanned_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
