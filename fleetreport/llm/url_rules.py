"""Allows or blocks web addresses by given rules and by rules mined from labels.

A given rule is a host with the beginning of a path.  Where none fits, rules mined
with FP-growth decide: combinations of address parts that mostly come with a label.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED = "#blocked"
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.7


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of an address: ``host:`` labels and ``path:`` words, numbers all alike."""
    labels = F.transform(F.split(host, r"[.\-]"), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(
        F.split(F.regexp_replace(F.lower(path), r"\d+", "0"), r"[/._\-]"), lambda x: F.concat(F.lit("path:"), x)
    )
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.isin("host:", "path:"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``antecedent, confidence, support`` of the part combinations that mostly come with a block.

    ``labelled`` has ``tokens`` and ``blocked``.  A rule that a shorter rule of at
    least its confidence covers is left out.
    """
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    baskets = stored(labelled.where(F.size("tokens") > 0).select(items.alias("items")), "url-baskets")
    rules = (
        FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
        .fit(baskets)
        .associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
        .select(F.array_sort("antecedent").alias("antecedent"), "confidence", "support")
    )
    rules = stored(rules, "url-rules")
    by_part = rules.select(F.explode("antecedent").alias("part"), F.col("antecedent").alias("longer"), F.col("confidence").alias("c"))
    covered = (
        rules.select(F.element_at("antecedent", 1).alias("part"), "antecedent", "confidence")
        .join(by_part, "part")
        .where(
            (F.size("antecedent") < F.size("longer"))
            & (F.size(F.array_except("antecedent", "longer")) == 0)
            & (F.col("confidence") >= F.col("c"))
        )
        .select(F.col("longer").alias("antecedent"))
        .distinct()
    )
    return rules.join(covered, "antecedent", "left_anti")


def _given_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def labels_from_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, blocked`` of the pages whose address a given rule decides."""
    verdict = _given_rule(rules, url_host(F.col("url")), url_path(F.col("url")))[1]
    return pages.select("page_id", (verdict == "block").alias("blocked")).where("blocked is not null")


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: list[tuple[str, str]],
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every page.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``blocked``; ``rules`` are pairs such as ``("block", "example.org/ads/")``.
    The longest given rule wins.  Elsewhere an address is blocked if a mined rule
    has all its parts in it, with that rule's ``confidence``, and allowed if not.
    A null address, or one without ``://``, has an empty host and path, and is
    allowed.  A repeated page is returned as often as it comes; a null label counts
    as none, and several labels of one page as blocked if any of them is.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.where("page_id is not null and blocked is not null").groupBy("page_id").agg(F.bool_or("blocked").alias("blocked"))
    mined = mine_rules(parts.join(known, "page_id"), min_support, min_confidence)
    # The index leads from one part of a rule to the rule; addresses with equal parts are looked up once.
    index = stored(mined.select(F.element_at("antecedent", 1).alias("part"), "antecedent", "confidence"), "url-index")
    kinds = parts.select("tokens").distinct()
    matched = (
        kinds.select("tokens", F.explode("tokens").alias("part"))
        .join(index, "part")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max("confidence").alias("confidence"))
    )
    rule, verdict = _given_rule(rules, F.col("host"), F.col("path"))
    by_method = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return parts.join(stored(matched, "url-matches"), "tokens", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_method).alias("verdict"), "confidence"
    )
