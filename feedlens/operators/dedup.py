"""Counting each five-minute bucket once: every row of the bucket's first trusted document survives.

"First" is chain order, (block_number, log_index) of the document. The trusted rows are shuffled once on
the bucket key and ranked within each bucket; the rollups after this group on supersets of the bucket
key, so that single shuffle is the only one the full rows go through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.provenance import union_all

BUCKET = ["day", "start_epoch"]
DOC = ["block_number", "log_index"]
ROWS_PER_TASK = 100_000


def deal_buckets(rows: DataFrame, total: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows``, of which there are ``total`` at most, with whole buckets dealt to tasks of about ``per_task`` rows.
    Choosing documents afterwards needs no other shuffle."""
    return rows.repartition(-(-total // per_task) or 1, *BUCKET)


def keep_first_document(trusted: DataFrame, bucket=BUCKET) -> DataFrame:
    """Every row of each bucket's first document; rows of later documents are dropped, whole.

    One shuffle on the bucket key, then a rank over each bucket (which Spark limits per partition
    before the shuffle as well). The rollups group by supersets of the bucket key, so they reuse this
    partitioning instead of shuffling again. A bucket holds at most a few documents of a capped number
    of elements, so no partition of this shuffle grows with the feed."""
    first = F.rank().over(Window.partitionBy(*bucket).orderBy(*DOC))
    return trusted.withColumn("_doc_rank", first).filter(F.col("_doc_rank") == 1).drop("_doc_rank")


def indexer_attempts(trusted_attempts: DataFrame) -> DataFrame:
    kept = keep_first_document(trusted_attempts)
    return kept.select(
        F.col("start_epoch").alias("bucket_start"),
        F.col("end_epoch").alias("bucket_end"),
        "day",
        F.lower("indexer_wallet").alias("indexer"),
        "indexer_url",
        F.col("subgraph_deployment_ipfs_hash").alias("deployment"),
        F.lower("chain").alias("chain"),
        F.lower("gateway_id").alias("gateway"),
        "query_count",
        F.coalesce(
            "num_indexer_200_responses", F.col("proportion_indexer_200_responses") * F.col("query_count")
        ).alias("num_200"),
        F.col("avg_indexer_latency_ms").alias("avg_latency_ms"),
        F.col("max_indexer_latency_ms").alias("max_latency_ms"),
        F.col("stdev_indexer_latency_ms").alias("stdev_latency_ms"),
        F.col("avg_indexer_blocks_behind").alias("avg_blocks_behind"),
        F.col("max_indexer_blocks_behind").alias("max_blocks_behind"),
        "avg_query_fee",
        "max_query_fee",
        "total_query_fees",
        "cid",
        "verified",
        "block_number",
        "log_index",
        "element",
    )


def query_results(trusted_results: DataFrame) -> DataFrame:
    kept = keep_first_document(trusted_results)
    return kept.select(
        F.col("start_epoch").alias("bucket_start"),
        F.col("end_epoch").alias("bucket_end"),
        "day",
        F.col("subgraph_deployment_ipfs_hash").alias("deployment"),
        F.lower("chain").alias("chain"),
        F.lower("gateway_id").alias("gateway"),
        "query_count",
        "gateway_query_success_rate",
        "user_attributed_error_rate",
        "avg_gateway_latency_ms",
        "max_gateway_latency_ms",
        "stdev_gateway_latency_ms",
        "avg_query_fee",
        "max_query_fee",
        "total_query_fees",
        "most_recent_query_ts",
        "cid",
        "verified",
        "block_number",
        "log_index",
        "element",
    )


def duplicate_bucket_audit(trusted_attempts: DataFrame, trusted_results: DataFrame) -> DataFrame:
    """Buckets with two or more trusted documents: the kept one (rank 1) and each displaced one."""
    per_doc = union_all(
        t.groupBy(F.lit(label).alias("topic"), *BUCKET, *DOC).agg(
            F.min("cid").alias("cid"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("query_count").alias("query_count"),
        )
        for label, t in (("indexer", trusted_attempts), ("query", trusted_results))
    )
    bucket = Window.partitionBy("topic", *BUCKET)
    ranked = per_doc.select(
        "*",
        F.row_number().over(bucket.orderBy(*DOC)).cast("int").alias("rank"),
        F.count(F.lit(1)).over(bucket).alias("documents"),
    ).filter(F.col("documents") >= 2)
    return ranked.select(
        "topic",
        "day",
        F.col("start_epoch").alias("bucket_start"),
        "block_number",
        "log_index",
        "cid",
        "rank",
        (F.col("rank") == 1).alias("kept"),
        "rows",
        "query_count",
    )
