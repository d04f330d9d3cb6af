"""Allow and block verdicts for URLs: given rules first, then rules mined from labelled URLs.

A URL is a set of tokens (host labels, path segments, query keys). FP-growth
finds token combinations that go with one label; a combination is kept as a rule
if enough labelled URLs have it and nearly all of them have that label. Labels
belong to documents, and a page's URL names its document by number. Mined
rules are found by inverted index: each is filed under its rarest token, so a
URL meets only the rules filed under one of its tokens.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
no token, and is allowed; URLs that no rule fits are allowed; of several mined
rules the most confident decides, then the better supported; URLs are judged
once each, however often they occur; empty tables and labels give no mined rule;
a document with several labels is blocked if one of them says so.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import materialize

#: (verdict, host, path) of rules that hold whatever is mined.
GIVEN_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Labelled URLs that a mined rule rests on at least; fewer often agree by chance.
LEAST_URLS = 10

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A to Z in lower case."""
    host = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; numbers count as one token."""
    labels = F.transform(F.split(url_host(url), r"\."), lambda t: F.concat(F.lit("host:"), t))
    number = F.lit(r"^[0-9]+")
    segments = F.transform(F.split(url_path(url), "/"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, number, F.lit("0"))))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda t: F.concat(F.lit("query:"), t))
    return F.filter(F.array_distinct(F.concat(labels, segments, keys)), lambda t: ~t.isin("host:", "path:"))


def url_document(url: Column) -> Column:
    """The document number that the last path segment starts with, else null."""
    return F.regexp_extract(url_path(url), r"/([0-9]+)[^/]*/?$", 1).try_cast("bigint")


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, verdict) of the distinct page URLs whose document has a label: poor or toxic ones are to be blocked."""
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    judged = labels.filter("quality is not null or toxic is not null").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    urls = pages.select("url", url_document(F.col("url")).alias("doc_id")).distinct()
    return urls.join(judged, "doc_id").select("url", F.when(F.col("bad"), "block").otherwise("allow").alias("verdict"))


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits a host, or its subdomain, and path; else null."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for v, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.95, longest: int = 3) -> DataFrame:
    """(tokens, verdict, confidence, support) learned from (url, verdict) rows."""
    label = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.select(F.concat(url_tokens(F.col("url")), F.array(label)).alias("items")).filter(F.size("items") > 1)
    baskets = materialize(baskets, "labelled-urls")
    support = min(1.0, max(support, LEAST_URLS / max(baskets.count(), 1)))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    return rules.filter(F.col("consequent")[0].startswith("verdict:") & (F.size("antecedent") <= longest)).select(
        F.col("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support"
    )


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, verdict) of the distinct ``urls`` that a mined rule fits."""
    tokens = materialize(urls.select("url", url_tokens(F.col("url")).alias("has")), "url-tokens")
    common = tokens.select(F.explode("has").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    numbered = rules.withColumn("rule_id", F.xxhash64("tokens", "verdict"))
    filed = numbered.select("*", F.explode("tokens").alias("token")).join(common, "token")
    index = filed.groupBy("rule_id").agg(
        F.min(F.struct("uses", "token")).getField("token").alias("token"),
        *[F.first(c).alias(c) for c in ("tokens", "verdict", "confidence", "support")],
    )
    met = tokens.select("url", "has", F.explode("has").alias("token")).join(index, "token")
    fitting = met.filter(F.size(F.array_except("tokens", "has")) == 0)
    best = fitting.groupBy("url").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
    return best.select("url", F.col("best.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str, str]] = GIVEN_RULES, labelled: DataFrame | None = None) -> DataFrame:
    """All pages with ``host``, ``path``, the given ``rule`` that fits, and a ``verdict``.

    Mined rules are learned from ``labelled`` (url, verdict) rows; without them
    only the given rules hold. Input columns with the names above are replaced.
    """
    own = {"host", "path", "rule", "verdict"}
    url = F.col(f"`{url_col}`")
    read = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in own]).alias("row"), url.alias("url"))
    split = read.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    known = split.withColumn("given", given_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        mined = pages.sparkSession.createDataFrame([], "url string, verdict string")
    else:
        open_urls = known.filter("given is null and url is not null").select("url").distinct()
        mined = mined_verdicts(open_urls, mine_rules(labelled))
    return known.join(mined.withColumnRenamed("verdict", "mined"), "url", "left").select(
        "row.*", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", "mined", F.lit("allow")).alias("verdict")
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_urls(pages, labelled=labelled_urls(pages, labels)).select("page_id", "host", "path", "rule", "verdict")
