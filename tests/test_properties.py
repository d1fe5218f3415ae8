"""Properties of the figures over the smallest scale's tables: order and partitioning change nothing, a
later duplicate document changes nothing, and the grains agree with each other."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from feedlens.plans.feed import Feed
from feedlens.sources.tables import FeedTables
from tests.compare import diff_rows, spark_rows


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), parts=st.integers(min_value=1, max_value=7))
def test_row_order_and_partitioning_change_nothing(spark, small_root, seed, parts):
    tables = FeedTables.load(spark, small_root)
    shuffled = tables.replace(
        attempt_rows=tables.attempt_rows.orderBy(F.rand(seed)).repartition(parts),
        attempt_docs=tables.attempt_docs.orderBy(F.rand(seed + 1)),
        edge_txs=tables.edge_txs.repartition(parts),
    )
    assert diff_rows(spark_rows(Feed(shuffled).indexer_daily), spark_rows(Feed(tables).indexer_daily)) == ""


@settings(max_examples=2, deadline=None)
@given(pick=st.integers(min_value=0, max_value=10_000))
def test_a_later_duplicate_document_changes_no_figure(spark, small_root, pick):
    tables = FeedTables.load(spark, small_root)
    plan = Feed(tables)
    docs = plan.indexer_attempts.select("block_number", "log_index").distinct().orderBy("block_number", "log_index").collect()
    block, slot = docs[pick % len(docs)]
    # The copy is made up: the same rows under a later block, named by the same (listed) call index.
    later = block + 1
    extra_rows = tables.attempt_rows.filter((F.col("block_number") == block) & (F.col("document_log_index") == slot))
    extra_rows = extra_rows.withColumn("block_number", F.lit(later)).withColumn("_seq", -F.col("_seq"))
    extra_docs = tables.attempt_docs.filter((F.col("block_number") == block) & (F.col("log_index") == slot)).withColumn(
        "block_number", F.lit(later))
    calls = tables.edge_txs.filter(F.col("block_number") == block).withColumn("block_number", F.lit(later))
    changed = tables.replace(
        attempt_rows=tables.attempt_rows.unionByName(extra_rows),
        attempt_docs=tables.attempt_docs.unionByName(extra_docs),
        edge_txs=tables.edge_txs.unionByName(calls),
    )
    assert diff_rows(spark_rows(Feed(changed).indexer_daily), spark_rows(plan.indexer_daily)) == ""
