"""A bad five minutes beside what other providers delivered on the same deployments in the same minutes.

Peers' figures are the totals of a deployment less the provider's own, so no provider is paired with
another. Everything groups on supersets of the bucket key, which the allocation buckets are already
partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions.columns import ratio

BUCKET = ("day", "bucket_start")
SERVED = (*BUCKET, "deployment", "chain")


def bad_bucket_peers(buckets: DataFrame, totals: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """One row for each bad bucket of ``totals`` (an indexer's buckets), with its peers' success on the
    deployments that both served, weighted by the indexer's own queries. ``buckets`` are allocation buckets.

    A NULL deployment or chain has no peers; a NULL indexer is one indexer."""
    # An indexer as a struct is never NULL, so that joins and sets keep the one without a name.
    named = lambda df: df.withColumn("who", F.struct("indexer"))
    bad = named(totals).filter((F.col("query_count") >= cfg.min_queries) & (F.col("num_200") < cfg.bad_below * F.col("query_count")))
    merged = named(buckets.filter("deployment is not null and chain is not null")).groupBy(*SERVED, "who").agg(
        F.coalesce(F.sum("query_count"), F.lit(0.0)).alias("own"), F.coalesce(F.sum("num_200"), F.lit(0.0)).alias("own_200"))
    # Providers without queries are nobody's peers.
    active = merged.filter("own > 0").groupBy(*SERVED).agg(
        F.sum("own").alias("all"), F.sum("own_200").alias("all_200"), F.collect_set("who").alias("served_by"))
    own = merged.join(bad.select(*BUCKET, "who"), [*BUCKET, "who"], "left_semi").join(active, [*SERVED]).select(
        *BUCKET, "who", "own", F.filter("served_by", lambda other: other != F.col("who")).alias("peers"),
        (F.col("all") - F.greatest("own", F.lit(0.0))).alias("peer_queries"),
        (F.col("all_200") - F.when(F.col("own") > 0, F.col("own_200")).otherwise(0.0)).alias("peer_200"))
    compared = own.filter(F.size("peers") > 0).groupBy(*BUCKET, "who").agg(
        F.sum("own").alias("compared_queries"), F.size(F.array_distinct(F.flatten(F.collect_list("peers")))).cast("long").alias("peers"),
        F.sum(F.col("own") * F.col("peer_200") / F.col("peer_queries")).alias("expected_200"))
    return bad.join(compared, [*BUCKET, "who"], "left").select(
        "indexer", "day", "bucket_start", "query_count", "num_200", ratio("num_200", "query_count").alias("success_rate"),
        F.coalesce("compared_queries", F.lit(0.0)).alias("compared_queries"), F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        ratio("expected_200", "compared_queries").alias("peer_success_rate"))
