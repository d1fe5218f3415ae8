"""Accounting for typed rows: each stored row is either counted in the figures or left out for a reason.

What happens to a row depends on its document, the call that named it and its bucket, never on its
measures. So rows are first summed per document and bucket, where Spark combines them before the shuffle,
and every test runs on one small row for each document instead of thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions.columns import in_calendar, is_true_text, measure, utc_day

# In the order in which they are tested: the first that applies is the row's outcome.
OUTCOMES = ("no_document", "unverified", "unlisted_sender", "off_calendar", "later_document", "counted")
DOCUMENT = ("block_number", "document_log_index")


def _outcomes_of(label: str, rows: DataFrame, docs: DataFrame, published: DataFrame, cfg: FeedConfig) -> DataFrame:
    parts = rows.groupBy(*DOCUMENT, "source_log_index", "start_epoch").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(measure(rows, "query_count")).alias("query_count"))
    verified = F.max(F.coalesce(is_true_text("verified"), F.lit(False))).alias("verified")
    known = docs.groupBy("block_number", F.col("log_index").alias("document_log_index")).agg(verified)
    named = published.select("block_number", F.col("log_index").alias("source_log_index"), F.lit(True).alias("listed")).distinct()
    on_calendar = in_calendar("start_epoch", cfg.calendar_first_epoch, cfg.calendar_last_epoch)
    tested = parts.join(known, [*DOCUMENT], "left").join(named, ["block_number", "source_log_index"], "left").withColumn(
        "problem",
        F.when(F.col("verified").isNull(), "no_document")
        .when(~F.col("verified") & F.lit(cfg.require_verified), "unverified")
        .when(F.col("listed").isNull(), "unlisted_sender")
        .when(~on_calendar, "off_calendar"))
    document = F.struct(*DOCUMENT)
    first = F.min(F.when(F.col("problem").isNull(), document)).over(Window.partitionBy("start_epoch"))
    late = F.when(document > first, "later_document").otherwise("counted")
    return tested.withColumn("first", first).select(
        F.lit(label).alias("topic"), F.when(on_calendar, utc_day("start_epoch")).alias("day"),
        F.coalesce("problem", late).alias("outcome"), *DOCUMENT, "rows", "query_count")


def account_for_rows(tables, published: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Rows, documents and queries of both topics by UTC day and outcome. The rows add up to the tables'
    row counts, and the counted ones are those that the figures are made of."""
    parts = [_outcomes_of(label, tables.rows(label), tables.docs(label), published, cfg) for label in cfg.labels]
    return parts[0].unionByName(parts[1]).groupBy("topic", "day", "outcome").agg(
        F.sum("rows").alias("rows"), F.count_distinct(F.struct(*DOCUMENT)).alias("documents"), F.sum("query_count").alias("query_count"))
