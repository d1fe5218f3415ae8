"""A small table of the UTC days a store holds, kept beside it, so that daily jobs find the latest day and its
extent without reading typed rows.

An ingest run changes only the days of the documents that it stored or replaced. Those days are counted again
and replaced in the table, so it always equals one that is computed from the whole feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.plans import ingest
from feedlens.plans.feed import Feed
from feedlens.sources import store
from feedlens.sources.tables import FeedTables
from feedlens.streaming import daily, versions

COUNTS = ("attempts", "results", "attempt_buckets", "result_buckets")
STORED_DAYS = "day date, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", newest_bucket_start bigint"


def count_days(f: Feed) -> DataFrame:
    """Rows and buckets of both topics for each day, from the rows that the figures are made of."""
    def buckets(kept: DataFrame, counts: dict) -> DataFrame:
        rows = kept.groupBy("day", "bucket_start").agg(F.count(F.lit(1)).alias("n"))
        return rows.select("day", "bucket_start", *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])

    both = buckets(f.indexer_attempts, {"attempts": F.col("n"), "attempt_buckets": F.lit(1)}).unionAll(
        buckets(f.query_results, {"results": F.col("n"), "result_buckets": F.lit(1)}))
    return both.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("bucket_start").alias("newest_bucket_start"))


def new_runs(spark: SparkSession, store_root: str, merged: str) -> DataFrame | None:
    """The runs that are not in the list ``merged`` yet; None if there are none."""
    runs = store.committed_runs(spark, store_root)
    if store.exists(spark, merged):
        runs = runs.join(spark.read.schema(f"{store.RUN} string").parquet(merged), store.RUN, "left_anti")
    names = runs.collect()  # those since the last merge
    return spark.createDataFrame(names, f"{store.RUN} string") if names else None


def touched_days(spark: SparkSession, store_root: str, runs: DataFrame, label: str, cfg: FeedConfig = DEFAULT) -> list[dt.date]:
    """Days with rows of the documents that the runs stored or replaced. Rows of replaced versions count too:
    their days may have lost them."""
    records = store.read_committed(spark, store_root, store.DOC_TABLES[label], store.RECORDS).join(runs, store.RUN, "left_semi")
    rows = store.all_rows(spark, store_root, label).join(records.select(*store.DOCUMENT), [*store.DOCUMENT], "left_semi")
    return daily.days_of(rows, cfg)


def refresh_stored_days(tables: FeedTables, store_root: str, cfg: FeedConfig = DEFAULT) -> None:
    """Bring the table up to date with the store's runs. ``tables`` hold what was stored before the store began."""
    spark, root = tables.edge_txs.sparkSession, f"{store_root}/days"
    runs = new_runs(spark, store_root, f"{root}/merged")
    whole = ingest.with_store(tables, store_root)
    if not store.exists(spark, f"{root}/merged"):
        counted = count_days(Feed(whole, cfg)).checkpoint(eager=True)  # one row for each day
        days = [r.day for r in counted.select("day").collect()]
    elif runs is not None:
        days = sorted({d for label in store.DOC_TABLES for d in touched_days(spark, store_root, runs, label, cfg)})
        only = {name: daily.restrict_to_days(getattr(whole, name), days) for name in store.ROW_TABLES.values()}
        counted = count_days(Feed(whole.replace(**only), cfg))
    else:
        return
    if days:
        versions.write_version(counted, days, root, versions.attempt_name(0))
    (spark.createDataFrame([], f"{store.RUN} string") if runs is None else runs).coalesce(1).write.mode("append").parquet(f"{root}/merged")


def ingest_and_count_days(tables: FeedTables, store_root: str, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """``ingest_feed``, with the table of days kept in step."""
    statuses = ingest.ingest_feed(tables, store_root, cfg)
    refresh_stored_days(tables, store_root, cfg)
    return statuses


def read_stored_days(spark: SparkSession, store_root: str) -> DataFrame:
    """The table, with ``latest`` for the last day that has attempts."""
    days = versions.read_current(spark, f"{store_root}/days", spark.createDataFrame([], STORED_DAYS).schema)
    last = F.max(F.when(F.col("attempts") > 0, F.col("day"))).over(Window.partitionBy())  # a row for each day
    return days.withColumn("latest", F.coalesce(F.col("day") == last, F.lit(False)))
