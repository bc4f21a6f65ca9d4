"""URL filter: block pages by rules, some given and some mined from labelled pages.

Frequent combinations of URL tokens that mostly lead to bad pages become blocking rules
(FP-growth). An inverted index from tokens to rules finds, for each URL, the rules whose
tokens it has all. Everything runs as Spark SQL expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import broadcast_if_small, stored, table

#: Given rules: host and path prefix, and what happens to pages under it.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A mined rule needs this many bad pages, however many pages are labelled, and this share of bad pages among
#: its own. Two good pages are added to its own, so that a rule seen on few pages is not trusted: with
#: fewer than three bad pages no rule reaches the share.
MIN_PAGES = 3
MIN_CONFIDENCE = 0.6
UNSEEN_GOOD = 2
#: Tokens a mined rule combines, at most.
MAX_TOKENS = 3
BAD = "label:bad"


def host(url: Column | str) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host_: Column | str, path_: Column | str) -> Column:
    """Distinct host labels and path words; digits alone say nothing about a site."""
    labels = F.transform(F.split(host_, r"\."), lambda t: F.concat(F.lit("h:"), t))
    words = F.transform(F.filter(F.split(F.lower(path_), r"[^a-z]+"), lambda t: t != ""), lambda t: F.concat(F.lit("p:"), t))
    return F.array_distinct(F.concat(labels, words))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_id, tokens, confidence) of token combinations that lead to bad pages.

    ``labelled`` has ``url`` and ``bad``. Rows with nulls are left out. A rule is pruned when
    a part of it is already a rule with at least its confidence.
    """
    pages = stored(labelled.filter("url is not null and bad is not null")
                   .select(F.monotonically_increasing_id().alias("page"), url_tokens(host("url"), path("url")).alias("tokens"), "bad"), "urls")
    tokens = pages.select("page", "bad", F.explode("tokens").alias("token"))
    # tokens that stand on the same pages are one item, or FP-growth would list all their combinations
    items = (tokens.groupBy("token").agg(F.count_if("bad").alias("bad_pages"), F.bit_xor(F.xxhash64("page")).alias("on"),
                                         F.bit_xor(F.xxhash64(F.lit(1), "page")).alias("on2"), F.count("*").alias("n"))
             .filter(F.col("bad_pages") >= min_pages).groupBy("n", "on", "on2").agg(F.array_sort(F.collect_list("token")).alias("item")))
    items = broadcast_if_small(stored(items.select("item", F.explode("item").alias("token")), "urls"))
    label = F.array(F.lit(BAD))
    baskets = stored(tokens.join(items, "token").groupBy("page", "bad").agg(F.collect_set("item").alias("items"))
                     .select(F.when(F.col("bad"), F.array_append("items", label)).otherwise(F.col("items")).alias("items")), "urls")
    # half a page less, so that rounding the share up gives min_pages again
    support = min(1.0, (min_pages - 0.5) / max(1, baskets.count()))
    frequent = stored(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
                      .filter(F.size("items") <= MAX_TOKENS + 1)
                      .select(F.array_sort("items").alias("items"), "freq"), "urls")
    bad = frequent.filter(F.array_contains("items", label)).select(
        F.array_remove("items", label).alias("items"), F.col("freq").alias("bad_pages"))
    rules = (bad.join(frequent, "items").filter(F.size("items") > 0)
             .select(F.col("items").alias("tokens"), (F.col("bad_pages") / (F.col("freq") + UNSEEN_GOOD)).alias("confidence"))
             .filter(F.col("confidence") >= min_confidence))
    # every proper part of a rule, to look up whether it is a rule by itself
    def parts(tokens: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.shiftleft(F.lit(1), MAX_TOKENS) - 1), lambda m: F.filter(
            tokens, lambda t, i: F.call_function("getbit", m, i.cast("int")) == 1))
    general = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    implied = (rules.select("tokens", "confidence", F.explode(parts(F.col("tokens"))).alias("part"))
               .filter((F.size("part") > 0) & (F.size("part") < F.size("tokens"))).join(general, "part")
               .filter("part_confidence >= confidence").select("tokens").distinct())
    # one rule for each choice of a token from every item
    choices = F.aggregate("tokens", F.array(F.array().cast("array<string>")), lambda chosen, item: F.flatten(
        F.transform(chosen, lambda c: F.transform(item, lambda t: F.array_append(c, t)))))
    return (rules.join(implied, "tokens", "left_anti").select(F.explode(choices).alias("tokens"), "confidence")
            .select(F.xxhash64("tokens").alias("rule_id"), "tokens", "confidence"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path) of the distinct URLs in ``urls`` that have all tokens of at least one mined rule."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    return (urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("tokens", "rule_id", "needed").count().filter("count = needed").select("tokens").distinct())


def given_rule(host_: Column, path_: Column) -> Column:
    """The longest given rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = [F.when((F.concat(F.lit("."), host_).endswith(f".{h}")) & path_.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(RULES, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (``page_id``, ``url``).

    Given rules decide where they fit, the longest first; elsewhere a page is blocked if a
    mined rule matches and allowed if not. A null URL, or one without ``://``, has an empty
    host and path and is allowed.
    """
    parsed = (pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
              .withColumn("tokens", url_tokens("host", "path")).withColumn("given", given_rule(F.col("host"), F.col("path"))))
    matched = match_rules(parsed.filter("given is null"), rules).withColumn("mined", F.lit("block"))
    return (parsed.join(matched, "tokens", "left")
            .select("page_id", "host", "path", F.col("given.rule").alias("rule"),
                    F.coalesce("given.verdict", "mined", F.lit("allow")).alias("verdict")))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs with ``bad``: whether the document they lead to, whose id ends their path, is labelled poor or toxic."""
    doc_id = F.regexp_extract(path("url"), r"/(\d{1,18})(?:\.html)?/?$", 1).try_cast("bigint")
    return (pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
            .select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, judged by their URL alone."""
    pages = table(spark, folder, "pages")
    return judge_urls(pages, mine_rules(labelled_pages(pages, table(spark, folder, "labels"))))
