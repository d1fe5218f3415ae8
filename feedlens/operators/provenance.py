"""Trust: which stored documents and typed rows count.

A typed row counts when its document is stored (and verified, by default) and the call that named the
document came from a listed publisher. Both tests are joins of the large row table against small
per-document and per-call tables; Spark sizes them from file statistics and adaptive execution turns
them into broadcast joins, so the rows are never shuffled to be trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.functions.columns import in_calendar, is_true_text, measure, utc_day, verified_filter
from feedlens.sources.schemas import ELEMENT_SPECS


def stored_documents(attempt_docs: DataFrame, result_docs: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Stored documents of both topics that pass the verification switch, keyed by topic, block and CID."""
    parts = [
        docs.filter(verified_filter("verified", cfg.require_verified)).select(
            F.lit(label).alias("topic"), "block_number", "cid"
        )
        for label, docs in (("indexer", attempt_docs), ("query", result_docs))
    ]
    return parts[0].unionByName(parts[1])


def _unpublished(rows: DataFrame, published: DataFrame) -> DataFrame:
    calls = published.select("block_number", F.col("log_index").alias("source_log_index"))
    return rows.join(calls, ["block_number", "source_log_index"], "left_anti")


def rejected_documents(attempt_rows: DataFrame, result_rows: DataFrame, published: DataFrame) -> DataFrame:
    """Stored documents no listed publisher named, with their typed-row counts. Verification is ignored."""
    parts = [
        _unpublished(rows, published)
        .groupBy(F.lit(label).alias("topic"), "block_number", "cid")
        .agg(F.count(F.lit(1)).alias("rows"))
        for label, rows in (("indexer", attempt_rows), ("query", result_rows))
    ]
    return parts[0].unionByName(parts[1])


def in_calendar_rows(rows: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Rows whose start_epoch lies in the calendar; the range filter reaches the Parquet scan."""
    return rows.filter(in_calendar("start_epoch", cfg.calendar_first_epoch, cfg.calendar_last_epoch))


def typed_columns(rows: DataFrame, label: str) -> list:
    """The element's declared columns with measures as doubles (most_recent_query_ts as bigint)."""
    text_fields, measures = ELEMENT_SPECS[label]
    cols = [F.col(f) for f in text_fields] + [F.col("start_epoch"), F.col("end_epoch")]
    for m in measures:
        if m == "most_recent_query_ts":
            cols.append(F.bround(measure(rows, m), 0).cast("long").alias(m))
        else:
            cols.append(measure(rows, m).alias(m))
    return cols


def trusted_rows(
    rows: DataFrame, docs: DataFrame, published: DataFrame, label: str, cfg: FeedConfig = DEFAULT
) -> DataFrame:
    """Typed rows of stored, verified documents named by a listed publisher, within the calendar."""
    doc_keys = docs.filter(verified_filter("verified", cfg.require_verified)).select(
        "block_number",
        F.col("log_index").alias("document_log_index"),
        is_true_text("verified").alias("doc_verified"),
    )
    calls = published.select("block_number", F.col("log_index").alias("source_log_index"))
    kept = (
        in_calendar_rows(rows, cfg)
        .join(doc_keys, ["block_number", "document_log_index"], "inner")
        .join(calls, ["block_number", "source_log_index"], "left_semi")
    )
    return kept.select(
        "cid",
        F.col("doc_verified").alias("verified"),
        "block_number",
        F.col("document_log_index").alias("log_index"),
        "element",
        *typed_columns(kept, label),
        utc_day("start_epoch").alias("day"),
    )


def trusted_attempts(attempt_rows, attempt_docs, published, cfg: FeedConfig = DEFAULT) -> DataFrame:
    return trusted_rows(attempt_rows, attempt_docs, published, "indexer", cfg)


def trusted_results(result_rows, result_docs, published, cfg: FeedConfig = DEFAULT) -> DataFrame:
    return trusted_rows(result_rows, result_docs, published, "query", cfg)


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
