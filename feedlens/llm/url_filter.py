"""Allow or block web pages by their URL: explicit rules first, then gradient-boosted trees.

A rule names a host and a path prefix (``example.org/en/``). It fits its host and all subdomains when
the URL's path starts with its path; of the rules that fit, the longest decides. URLs that no rule
fits are judged by boosted trees on lexical features (length, depth, digit share, character entropy,
parameter counts) and on how often labelled URLs with the same host suffix were blocked. Everything is
column expressions and Spark ML.

Defined results: a NULL URL or one without ``://`` has an empty host and path and is judged by the
trees like any other; repeated rows get equal verdicts; with no labelled URL, or labels of one kind
only, there is nothing to tell apart and every unruled URL gets that one verdict (``allow`` if none).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import ascii_lower, corpus_table, with_results

ALLOW, BLOCK = "allow", "block"
# The deployment's editorial rules, as (host, path prefix, verdict).
DEFAULT_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
FEATURES = ("url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "entropy",
            "parameters", "hyphens", "has_fragment", "top_suffix_rate", "site_suffix_rate")
_SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class TreeSettings:
    """How the trees are trained. At most ``max_labelled`` labelled URLs are used, chosen by hash."""

    max_labelled: int = 20_000
    trees: int = 12
    depth: int = 4
    # Weight of the overall block rate in the rate of a suffix with few labelled URLs.
    smoothing: float = 5.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _SPLIT, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _SPLIT, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=DEFAULT_RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; both NULL where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _share(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the text's characters."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    chars = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(chars, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """The URLs with their lexical features and the two host suffixes whose statistics are looked up."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    count = lambda what, pattern: F.length(what) - F.length(F.regexp_replace(what, pattern, ""))
    return urls.select(
        "*",
        F.length(text).alias("url_length"), F.length(host).alias("host_length"), F.length(path).alias("path_length"),
        count(host, r"\.").alias("host_depth"), count(path, "/").alias("path_depth"),
        _share(text, r"[^0-9]+").alias("digit_share"), _entropy(text).alias("entropy"),
        count(text, "=").alias("parameters"), count(host, "-").alias("hyphens"),
        text.contains("#").cast("int").alias("has_fragment"),
        F.substring_index(host, ".", -1).alias("top_suffix"), F.substring_index(host, ".", -2).alias("site_suffix"),
    )


class UrlTrees:
    """Boosted trees trained from labelled URLs (columns ``url`` and ``blocked``, 0 or 1)."""

    def __init__(self, labelled: DataFrame, settings: TreeSettings = TreeSettings()):
        self.settings = settings
        sample = (labelled.select("url", F.col("blocked").cast("double").alias("blocked"))
                  .orderBy(F.xxhash64("url"), "url", "blocked").limit(settings.max_labelled))
        sample = lexical_features(sample).persist()
        count, mean = sample.agg(F.count(F.lit(1)), F.avg("blocked")).first()
        self.base_rate = mean or 0.0
        self.model = None
        if count and 0 < self.base_rate < 1:
            # One row per suffix of the bounded sample, so at most max_labelled rows are broadcast.
            rate = (F.sum("blocked") + settings.smoothing * self.base_rate) / (F.count(F.lit(1)) + settings.smoothing)
            self.rates = {s: sample.groupBy(s).agg(rate.alias(f"{s}_rate")).persist() for s in ("top_suffix", "site_suffix")}
            trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=settings.trees,
                                  maxDepth=settings.depth, stepSize=0.3, seed=7)
            self.model = trees.fit(self._vectors(sample).select("features", "blocked").coalesce(1))
        sample.unpersist()

    def _vectors(self, featured: DataFrame) -> DataFrame:
        for suffix, table in self.rates.items():
            featured = featured.join(F.broadcast(table), suffix, "left").fillna({f"{suffix}_rate": self.base_rate})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)

    def block_probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``url`` and any columns named with a leading underscore) with ``_block_probability``."""
        if self.model is None:
            return urls.withColumn("_block_probability", F.lit(float(self.base_rate)))
        scored = self.model.transform(self._vectors(lexical_features(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("_block_probability"))


def filter_urls(pages: DataFrame, rules=DEFAULT_RULES, labelled: DataFrame | None = None,
                settings: TreeSettings = TreeSettings(), url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    ``labelled`` holds the URLs to learn from; without it, the pages that a rule decides serve as
    labels. Input columns with the name of a result are replaced."""
    ruled = F.col("_verdict").isNotNull()
    everything = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("_page")
    rows = pages.select(everything, F.col(url).alias("url"))
    rows = rows.select("_page", "url", host_of(F.col("url")).alias("_host"), path_of(F.col("url")).alias("_path"))
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    rows = rows.select("*", rule.alias("_rule"), verdict.alias("_verdict"))
    if labelled is None:
        labelled = rows.filter(ruled & F.col("url").isNotNull()).select(
            "url", (F.col("_verdict") == BLOCK).cast("int").alias("blocked"))
    scored = UrlTrees(labelled, settings).block_probability(rows)
    learned = F.when(F.col("_block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    results = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule"),
               "verdict": F.coalesce("_verdict", learned), "block_probability": F.col("_block_probability")}
    kept = [c for c in pages.columns if c.lower() not in results]
    return scored.select(*[F.col("_page").getField(c).alias(c) for c in kept],
                         *[column.alias(name) for name, column in results.items()])


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page of the crawl by its URL."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_probability")
