"""When a deployment failed its users, for how long, and which provider failed most attempts meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.sources.sinks import materialize

# Share of a bucket's queries that must fail, beyond users' own errors, before it counts as bad.
FAILED_ABOVE = 0.1


def failing_buckets(results: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Bad buckets per deployment and chain, each with the start of its run of consecutive bad buckets.

    ``served`` holds deployment and chain; as a struct it is never NULL, so joins keep those without a name.
    A deployment has one row per bucket here, so its window grows with time alone."""
    failed = F.col("query_count") * F.greatest(F.lit(0.0), 1 - F.col("gateway_query_success_rate") - F.coalesce("user_attributed_error_rate", F.lit(0.0)))
    rows = results.filter("query_count is not null and gateway_query_success_rate is not null")
    totals = rows.groupBy("deployment", "chain", "bucket_start").agg(F.sum("query_count").alias("query_count"), F.sum(failed).alias("failed_queries"))
    bad = totals.filter((F.col("query_count") >= cfg.min_queries) & (F.col("failed_queries") > FAILED_ABOVE * F.col("query_count")))
    order = Window.partitionBy("deployment", "chain").orderBy("bucket_start")
    follows = F.coalesce(F.col("bucket_start") - F.lag("bucket_start").over(order) == cfg.bucket_seconds, F.lit(False))
    marked = bad.withColumn("first", F.when(~follows, F.col("bucket_start")))
    return marked.select(F.struct("deployment", "chain").alias("served"), "bucket_start", "query_count", "failed_queries",
                         F.last("first", ignorenulls=True).over(order).alias("outage_start"))


def deployment_outages(results: DataFrame, attempts: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """One row per outage: a maximal run of bad buckets. ``results`` and ``attempts`` are the kept rows of both kinds.

    Attempts are summed per provider before the outage's totals, so a busy deployment is no burden for one task."""
    bad = materialize(failing_buckets(results, cfg), "failing-buckets")
    outage = ["served", "outage_start"]
    spans = bad.groupBy(*outage).agg(
        (F.max("bucket_start") + cfg.bucket_seconds).alias("outage_end"), F.count(F.lit(1)).alias("buckets"),
        F.sum("query_count").alias("query_count"), F.sum("failed_queries").alias("failed_queries"))
    known = attempts.filter("indexer is not null and query_count is not null and num_200 is not null").select(
        F.struct("deployment", "chain").alias("served"), "bucket_start", "indexer", (F.col("query_count") - F.col("num_200")).alias("failed"))
    each = known.join(bad.select(*outage, "bucket_start"), ["served", "bucket_start"]).groupBy(*outage, "indexer").agg(F.sum("failed").alias("failed"))
    shown = F.round("failed", 6)
    blamed = each.groupBy(*outage).agg(
        F.count(F.lit(1)).alias("indexers"), F.round(F.sum("failed"), 6).alias("failed_attempts"),
        F.min(F.when(shown > 0, F.struct((-shown).alias("order"), "indexer")))["indexer"].alias("top_indexer"))
    return spans.join(blamed, outage, "left").select(
        "served.deployment", "served.chain", "outage_start", "outage_end", "buckets", "query_count", "failed_queries",
        F.coalesce("indexers", F.lit(0)).cast("long").alias("indexers"), F.coalesce("failed_attempts", F.lit(0.0)).alias("failed_attempts"), "top_indexer")
