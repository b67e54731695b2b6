"""URL filtering: a list of domain rules, and association rules mined from labelled URLs.

FP-growth finds combinations of URL parts that go together with a verdict. Rules with enough support and
confidence are filed under their rarest part, and a URL is compared only with the rules filed under one of its parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host and path, verdict): holds for the host and its subdomains where the path begins so; the longest wins.
DOMAIN_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.6
_VERDICT = "verdict="


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the next slash, question mark or hash, A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to the question mark or hash; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def domain_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = DOMAIN_RULES) -> Column:
    """struct(length, rule, verdict) of the longest rule that fits, else null."""
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def url_parts(host: Column, path: Column) -> Column:
    """The different labels of the host and steps of the path; numbers and numbered files name one page only and are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    steps = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path="), x))
    return F.array_distinct(F.filter(F.concat(labels, steps), lambda x: ~x.rlike(r"=(\d+(\.\w+)?)?$")))


def mine_rules(labelled: DataFrame, parts: str = "parts", verdict: str = "verdict", min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules as rows: part (the rarest), parts, verdict, confidence, support. Rows without a verdict don't count."""
    spark = labelled.sparkSession
    items = labelled.where(F.col(verdict).isNotNull()).select(F.concat(F.col(parts), F.array(F.concat(F.lit(_VERDICT), verdict))).alias("items"))
    if items.isEmpty():
        return spark.createDataFrame([], "part string, parts array<string>, verdict string, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq")
    rules = (model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT))
             .select(F.col("antecedent").alias("parts"), F.expr(f"substring(consequent[0], {len(_VERDICT) + 1})").alias("verdict"), "confidence", "support"))
    filed = rules.select("*", F.explode("parts").alias("part")).join(single, "part")
    return (filed.groupBy("parts", "verdict", "confidence", "support").agg(F.min(F.struct("freq", "part"))["part"].alias("part"))
            .select("part", "parts", "verdict", "confidence", "support"))


def match_rules(urls: DataFrame, rules: DataFrame, key: str, parts: str = "parts") -> DataFrame:
    """For each key with a rule that fits: the verdict of the most confident one (then of the one with most support)."""
    rule = F.struct("confidence", "support", "verdict")
    filed = rules.select("part", F.col("parts").alias("_needed"), rule.alias("_rule"))
    found = urls.select(key, parts, F.explode(parts).alias("part")).join(filed, "part")
    found = found.where(F.size(F.array_except("_needed", parts)) == 0)
    return found.groupBy(key).agg(F.max("_rule").alias("r")).select(key, "r.verdict", "r.confidence")
