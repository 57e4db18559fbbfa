"""Allow or block URLs: by rules where one fits, else by boosted trees over the URL's spelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.operators.broadcast import small_side

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in a host that mark it as one to block, for labelling URLs to learn from.
UNWANTED = ("bets", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "viagra", "xxx")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path. Both are empty for NULL and for text without ``://``."""
    after = F.regexp_extract(url, r"^[\s\S]*?://([\s\S]*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_suffix(host: Column) -> Column:
    """The last label of a host, with its port if it has one."""
    return F.regexp_extract(host, r"([^.]*)$", 1)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, rule, ruling)``: for each page with a fitting rule, the longest.

    ``pages`` has ``page_id`` (unique), ``host`` and ``path``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule fits its host and all subdomains where the path starts with the rule's.
    """
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("tail"), F.col("path").alias("start"), F.col("verdict").alias("ruling"))
    return (pages.select("page_id", "path", F.explode(tails).alias("tail"))
            .join(small_side(rules), ["tail"]).filter(F.col("path").startswith(F.col("start")))
            .withColumn("rule", F.concat("tail", "start")).groupBy("page_id")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "ruling")).alias("best"))
            .select("page_id", "best.rule", "best.ruling"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What a URL's spelling shows: lengths, depth, digits, entropy, parameters and its suffix."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(host), F.lit(1))
    letters = F.filter(F.split(host, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: (size - F.length(F.replace(host, c, F.lit("")))) / size)
    suffix = url_suffix(host)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "labels": count(host, r"\."),
        "hyphens": count(host, "-"),
        "depth": count(path, "/[^/]"),
        "host_digits": count(host, "[0-9]") / size,
        "url_digits": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "vowels": count(host, "[aeiou]") / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": count(url, "[?&][^=&#]+="),
        "suffix_length": F.length(suffix).cast("double"),
    }


def with_suffix_rates(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``suffix_rate``: the smoothed share of blocked URLs under each URL's last host label.

    The labelled URLs are cut into two halves by hash and each URL sees the half it is not in, so
    its own label never enters its rate.
    """
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    rates = labelled.groupBy(url_suffix(F.col("host")).alias("suffix"), (1 - half).alias("half")).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate"))
    return (urls.withColumns({"suffix": url_suffix(F.col("host")), "half": half})
            .join(small_side(stored(rates, "suffix-rates")), ["suffix", "half"], "left")
            .withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(0.5))))


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted: Sequence[str] = UNWANTED, sample: int = 20_000,
               trees: int = 10, depth: int = 3, labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    The verdict is that of the longest fitting rule. Where none fits, gradient-boosted trees
    decide. They learn from about ``sample`` URLs of ``labelled(url, blocked)``; rows with a NULL
    in either column are not used. Without that table the pages themselves are labelled by whether
    the host holds a word of ``unwanted``. The trees see only a URL's spelling, so they also judge
    hosts that hold none. Without both kinds of label there is nothing to learn and such URLs are
    allowed, as are URLs without a host. ``page_id`` must be unique.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = match_rules(pages, rules)
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    if labelled is None:
        seen = pages.select("url", "host", "path", F.col("host").rlike("|".join(unwanted)).cast("double").alias("label"),
                            F.xxhash64("url", "page_id").alias("draw"))
    else:
        seen = labelled.select("url", host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"),
                               F.xxhash64(*labelled.columns).alias("draw"))
    seen = seen.filter("host != '' AND label IS NOT NULL")
    kinds = {r.label: r["count"] for r in seen.groupBy("label").count().collect()}
    verdict = F.lit("allow")
    judged = pages
    if len(kinds) == 2:
        # Each label gives half of the sample, as far as it has rows.
        share, weight = F.lit(0.0), F.lit(0.0)
        for label, rows in kinds.items():
            share = F.when(F.col("label") == label, F.lit(min(1.0, sample / 2 / rows))).otherwise(share)
            weight = F.when(F.col("label") == label, F.lit(max(1.0, rows / (sample / 2)))).otherwise(weight)
        chosen = seen.filter(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
        features["suffix_rate"] = F.col("suffix_rate")
        columns = [c.alias(n) for n, c in features.items()]
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        learn = assembler.transform(with_suffix_rates(chosen, seen).select("label", weight.alias("weight"), *columns))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, weightCol="weight", seed=1).fit(
            learn.select("label", "weight", "features").coalesce(2))
        judged = model.transform(assembler.transform(with_suffix_rates(pages, seen).select(*pages.columns, *columns)))
        verdict = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return (judged.select("page_id", "host", "path", verdict.alias("judged")).join(ruled, "page_id", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruling", "judged").alias("verdict")))
