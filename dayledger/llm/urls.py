"""Judge URLs by host and path rules, and by character language models where no rule fits.

The rules' own verdicts train two smoothed Markov models of variable order, one for accepted
and one for rejected URLs.  A URL without a rule is judged by the difference of its
log-likelihoods under both, divided by its length, against a calibrated cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.session import new_work_dir, read_table

# Host, path prefix and verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
ORDER = 4
# Weight, in characters, of the next shorter context when a longer one is smoothed.
SMOOTHING = 2.0
ALPHABET = 256
START = "\x02"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of its text and verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _character_scores(grams: DataFrame, order: int) -> DataFrame:
    """For each gram, the log ratio of its last character's probability in both models.

    ``grams`` holds every run of ``order`` characters in any URL, with its numbers of places in
    accepted (``good``) and rejected (``bad``) ones.  Each context length smooths the next one.
    """
    scored = grams.withColumns({"p_good": F.lit(1.0 / ALPHABET), "p_bad": F.lit(1.0 / ALPHABET)})
    for n in range(1, order + 1):
        tail = F.substring("gram", order - n + 1, n)
        seen = grams.groupBy(tail.alias("tail")).agg(F.sum("good").alias("g"), F.sum("bad").alias("b"))
        context = F.substring("tail", 1, n - 1)
        totals = seen.groupBy(context.alias("context")).agg(F.sum("g").alias("all_g"), F.sum("b").alias("all_b"))
        counts = seen.join(totals, context == F.col("context")).drop("context")
        scored = scored.join(counts, tail == F.col("tail")).select(
            "gram", "good", "bad",
            ((F.col("g") + SMOOTHING * F.col("p_good")) / (F.col("all_g") + SMOOTHING)).alias("p_good"),
            ((F.col("b") + SMOOTHING * F.col("p_bad")) / (F.col("all_b") + SMOOTHING)).alias("p_bad"))
    return scored.select("gram", F.ln(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               order: int = ORDER) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score``.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest
    wins.  Other URLs are allowed if ``score``, their mean log ratio for each character, is at
    least the cutoff half-way between the mean scores of accepted and rejected URLs.  A null or
    empty URL scores 0.  Where either kind has no examples, all scores and the cutoff are 0, so
    such URLs are allowed.  Rows are judged one by one: repeated rows stay.
    """
    spark = pages.sparkSession
    stored = new_work_dir(spark, "url-scores")
    text = F.coalesce("url", F.lit(""))
    rule = longest_rule(url_host(text), url_path(text), rules)
    # Equal URLs have equal scores, so each is scored once.
    urls = (pages.select(text.alias("text"), rule["verdict"].alias("known"))
            .filter("text <> ''").groupBy("text", "known").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(START * (order - 1)), "text")
    places = urls.select("text", "known", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text")),
        lambda at: F.substring(padded, at, F.lit(order)))).alias("gram"))
    grams = places.groupBy("gram").agg(
        F.sum(F.when(F.col("known") == "allow", F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("known") == "block", F.col("n")).otherwise(0)).alias("bad"))
    grams.write.parquet(f"{stored}/grams")
    ratios = _character_scores(spark.read.parquet(f"{stored}/grams"), order)
    (places.join(ratios, "gram").groupBy("text", "known", "n")
     .agg(F.avg("ratio").alias("score")).write.parquet(f"{stored}/urls"))
    scores = spark.read.parquet(f"{stored}/urls")
    means = {r["known"]: r["mean"] for r in scores.filter("known IS NOT NULL").groupBy("known").agg(
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean")).collect()}
    trained = len(means) == 2
    cutoff = (means["allow"] + means["block"]) / 2 if trained else 0.0
    score = F.coalesce("score", F.lit(0.0)) if trained else F.lit(0.0)
    return (pages.select("page_id", text.alias("text"))
            .join(scores.select("text", "score"), "text", "left")
            .select("page_id", url_host(F.col("text")).alias("host"), url_path(F.col("text")).alias("path"),
                    longest_rule(url_host(F.col("text")), url_path(F.col("text")), rules).alias("found"),
                    score.alias("score"))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") >= cutoff, "allow").otherwise("block"))
                    .alias("verdict"), "score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, folder, "pages"))
