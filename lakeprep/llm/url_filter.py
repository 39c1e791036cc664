"""Allow or block urls by fixed rules, and by rules mined from what those decide.

A fixed rule names a host and the start of a path. Urls that no fixed rule fits
are judged by association rules: FP-growth finds combinations of url tokens that
go with a verdict among the urls that fixed rules have judged. The rules are looked
up by their tokens in an inverted index.

FP-growth lists every combination of tokens that occur together, which doubles with
each part that the paths of a large site share. Tokens that always or nearly always
occur together are therefore one item, which a url has if it holds any of them.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.session import shared_root

#: Verdicts as items beside the tokens; no token starts like them.
ALLOW, BLOCK = "allow", "block"
SUPPORT = 0.002
CONFIDENCE = 0.8
#: Tokens are one item if they agree in all marks of a band: always if they occur in the same urls,
#: with a probability of 0.99 if they share 98 % of them, and of 0.0001 if they share half.
BANDS, MARKS = 4, 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path, from a url with ``://``; else both are empty."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``example.org/blog/`` also fits subdomains of its host."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a url: the labels of its host and the parts of its path, digits as 0."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.regexp_replace(path, r"\d+", "0"), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.endswith(":"))))


def token_items(judged: DataFrame, support: float) -> DataFrame:
    """``token, item`` for each token in at least a share of ``support`` of the rows of ``tokens``.

    An item is named by one of its tokens. Each mark of a token is the smallest hash, of many
    sorts, of the sets of tokens that it occurs in, so tokens with nearly the same ones often agree in it.
    """
    least = support * judged.count()
    own = F.xxhash64("tokens")
    marks = [F.min(F.col("own").bitwiseXOR(F.xxhash64(F.lit(i)))) for i in range(BANDS * MARKS)]
    bands = F.array(*[F.xxhash64(F.lit(i), *marks[i * MARKS : (i + 1) * MARKS]) for i in range(BANDS)])
    marked = (
        judged.select(own.alias("own"), F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"), bands.alias("bands"))
        .where(F.col("n") >= least)
        .select("token", F.explode("bands").alias("band"))
        .checkpoint()
    )
    first = marked.groupBy("band").agg(F.min("token").alias("first"))
    return marked.join(first, "band").groupBy("token").agg(F.min("first").alias("item"))


def mined_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``rule, tokens, n, verdict, confidence, support`` from ``tokens, verdict`` of judged urls.

    ``tokens`` has ``token, item`` for all tokens of the rule's ``n`` items. A rule is left out
    if another with fewer of its items is as sure of the same verdict.
    """
    items = token_items(judged, support).checkpoint()
    sets = (
        judged.select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(items, "token")
        .groupBy("tokens")
        .agg(F.collect_set("item").alias("items"))
    )
    baskets = judged.join(sets, "tokens").select(F.concat("items", F.array("verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (
        model.associationRules.where(F.col("consequent")[0].isin(ALLOW, BLOCK))
        .select(
            F.array_sort("antecedent").alias("items"),
            F.col("consequent")[0].alias("verdict"),
            "confidence",
            "support",
        )
        .withColumn("rule", F.array_join("items", " "))
        .checkpoint()
    )
    # Compared through the smaller rule's first item, which the larger one must hold.
    smaller = rules.select(
        F.col("items")[0].alias("item"),
        F.col("items").alias("fewer"),
        F.col("verdict").alias("same"),
        F.col("confidence").alias("sure"),
    )
    needless = (
        rules.select("rule", "items", "verdict", "confidence", F.explode("items").alias("item"))
        .join(smaller, "item")
        .where("verdict = same AND sure >= confidence AND size(fewer) < size(items)")
        .where(F.size(F.array_except("fewer", "items")) == 0)
        .select("rule", "verdict")
        .distinct()
    )
    return (
        rules.join(needless, ["rule", "verdict"], "left_anti")
        .withColumn("item", F.explode("items"))
        .join(items, "item")
        .groupBy("rule", F.size("items").alias("n"), "verdict", "confidence", "support")
        .agg(F.collect_list(F.struct("token", "item")).alias("tokens"))
    )


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, mined, verdict``: the surest rule that has a token of each of its items in a set of tokens.

    ``tokens`` has each set once. Of equally sure rules the better supported one counts.
    """
    index = rules.select(F.inline("tokens"), "rule", "n", "verdict", "confidence", "support")
    return (
        tokens.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "rule", "n", "verdict", "confidence", "support")
        .agg(F.size(F.collect_set("item")).alias("held"))
        .where("held = n")
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "rule", "verdict")).alias("best"))
        .select("tokens", F.col("best.rule").alias("mined"), F.col("best.verdict").alias("verdict"))
    )


def judge_urls(
    pages: DataFrame, rules: dict[str, str], support: float = SUPPORT, confidence: float = CONFIDENCE
) -> DataFrame:
    """``page, host, path, rule, mined, verdict`` for each page, the first a struct of all its columns.

    ``rules`` gives a verdict, ``allow`` or ``block``, for each fixed rule. ``rule`` is
    the fixed rule that decided, ``mined`` the association rule. A url that neither
    fits is allowed, so a null url or one without ``://`` is too; its host and path are
    empty. Repeated rows count as often as they occur. An empty table gives an empty
    result.
    """
    shared_root(pages.sparkSession)
    rows = pages.select(F.struct("*").alias("page"), "url")
    host, path = host_and_path(F.col("url"))
    rows = rows.select("page", host.alias("host"), path.alias("path"))
    verdict = F.lit(None).cast("string")
    for rule, own in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(own)).otherwise(verdict)
    rows = (
        rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("fixed", verdict)
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    )
    judged = rows.where("fixed IS NOT NULL").select("tokens", F.col("fixed").alias("verdict"))
    unjudged = rows.where("fixed IS NULL").select("tokens").distinct()
    matched = match_rules(unjudged, mined_rules(judged, support, confidence))
    return rows.join(matched, "tokens", "left").select(
        "page",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNull(), F.col("mined")).alias("mined"),
        F.coalesce("fixed", "verdict", F.lit(ALLOW)).alias("verdict"),
    )
