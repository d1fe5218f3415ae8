"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row, and a day range on the
day-partitioned store prunes partitions."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.plans.feed import Feed
from feedlens.operators import dedup, reads
from feedlens.sources.tables import FeedTables


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan_has_no_python_and_prunes_columns(spark, small_root):
    plan = plan_text(Feed.load(spark, small_root).indexer_daily)
    assert "Python" not in plan and "ArrowEval" not in plan
    scans = [s for s in plan.split("Scan parquet") if "attempt_rows.parquet" in s.split("\n(")[0]]
    assert scans
    for section in scans:
        details = section.split("\n(")[0]
        read_schema = next(line for line in details.splitlines() if line.startswith("ReadSchema"))
        pushed = next(line for line in details.splitlines() if line.startswith("PushedFilters"))
        assert "block_hash" not in read_schema and "max_query_fee" not in read_schema
        assert "GreaterThanOrEqual(start_epoch,1000080000)" in pushed


def test_rows_are_shuffled_once_before_the_bucket_rollups(spark, small_root):
    plan = Feed.load(spark, small_root).allocation_bucket._jdf.queryExecution().executedPlan().toString()
    exchanges = [line.strip() for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("hashpartitioning(day#" in line and "start_epoch#" in line for line in exchanges) == 1
    assert not any("hashpartitioning(indexer#" in line for line in exchanges)


def test_day_range_becomes_a_pushed_start_epoch_range(spark, small_root):
    tables = FeedTables.load(spark, small_root)
    plan = plan_text(reads.rows_for_days(tables.attempt_rows, dt.date(2026, 3, 5), dt.date(2026, 3, 6)))
    pushed = "".join(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(start_epoch,1772668800)" in pushed and "LessThanOrEqual(start_epoch,1772841599)" in pushed


def test_view_catalog_registers_queryable_views(spark, small_root):
    from feedlens.plans import jobs

    catalog = {r.view: r for r in jobs.view_catalog(spark, small_root).collect()}
    assert {"edge_txs", "indexer_daily", "seconds_behind"} <= set(catalog)
    assert catalog["indexer_daily"].rows == spark.sql("SELECT count(*) FROM indexer_daily").first()[0]
    assert "worst_bucket_start bigint" in catalog["indexer_daily"].columns


def test_recent_rows_are_the_newest_first(spark, small_root):
    tables = FeedTables.load(spark, small_root)
    got = [(r.block_number, r.log_index) for r in reads.recent_rows(tables.edge_txs, 5).collect()]
    assert got == sorted(got, reverse=True) and len(got) == 5
    top = tables.edge_txs.agg({"block_number": "max"}).first()[0]
    assert got[0][0] == top


def test_tasks_that_choose_documents_keep_their_size(spark):
    rows = spark.range(6000).selectExpr("date_add(date'2026-04-10', cast(id % 2 as int)) as day", "id % 500 as start_epoch", "id % 3 as block_number", "0 as log_index")
    kept = dedup.keep_first_document(dedup.deal_buckets(rows, 6000, 300))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    held = dedup.deal_buckets(rows, 6000, 300).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count_distinct("start_epoch").alias("buckets")).collect()
    assert len(held) == 20 and max(r.n for r in held) < 900
    assert sum(r.buckets for r in held) == 500  # each in one task
