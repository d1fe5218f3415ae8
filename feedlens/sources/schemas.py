"""Declared schemas of the feed's tables and of the document elements.

Nothing is inferred: every read names its schema, so a file that drifts fails loudly instead of
changing a type under the figures.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE = [
    ("block_number", T.LongType()),
    ("block_hash", T.StringType()),
    ("block_timestamp", T.LongType()),
    ("tx_hash", T.StringType()),
    ("log_index", T.LongType()),
    ("address", T.StringType()),
    ("_seq", T.LongType()),
]

LINEAGE = [
    ("cid", T.StringType()),
    ("document_log_index", T.LongType()),
    ("source_log_index", T.LongType()),
    ("element", T.LongType()),
]

# Declared element fields of an attempt document, in document order. Text fields, then the two epochs,
# then the eleven measures.
ATTEMPT_TEXT_FIELDS = ["indexer_wallet", "indexer_url", "subgraph_deployment_ipfs_hash", "chain", "gateway_id"]
ATTEMPT_MEASURES = [
    "query_count",
    "num_indexer_200_responses",
    "proportion_indexer_200_responses",
    "avg_indexer_latency_ms",
    "max_indexer_latency_ms",
    "stdev_indexer_latency_ms",
    "avg_indexer_blocks_behind",
    "max_indexer_blocks_behind",
    "avg_query_fee",
    "max_query_fee",
    "total_query_fees",
]

# Declared element fields of a result document.
RESULT_TEXT_FIELDS = ["subgraph_deployment_ipfs_hash", "chain", "gateway_id"]
RESULT_MEASURES = [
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
]

EPOCH_FIELDS = ["start_epoch", "end_epoch"]


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def rows_schema(text_fields, measures, measure_type=T.StringType()) -> T.StructType:
    """Typed-row layout: envelope, lineage, element text fields, epochs, measures."""
    cols = ENVELOPE + LINEAGE + [(f, T.StringType()) for f in text_fields]
    cols += [(f, T.LongType()) for f in EPOCH_FIELDS]
    cols += [(m, measure_type) for m in measures]
    return _struct(cols)


EDGE_TXS = _struct(ENVELOPE + [("selector", T.StringType()), ("input", T.StringType()), ("tx_from", T.StringType())])
DOCS = _struct(ENVELOPE + [("cid", T.StringType()), ("content", T.StringType()), ("verified", T.StringType())])
ATTEMPT_ROWS = rows_schema(ATTEMPT_TEXT_FIELDS, ATTEMPT_MEASURES)
RESULT_ROWS = rows_schema(RESULT_TEXT_FIELDS, RESULT_MEASURES)
FETCHED_DOCS = _struct(
    [
        ("cid", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("status", T.StringType()),
        ("content", T.StringType()),
        ("content_sha256", T.StringType()),
    ]
)
PUBLISHERS = _struct([("address", T.StringType()), ("note", T.StringType())])
CHAIN_BLOCK_TIMES = _struct([("chain", T.StringType()), ("block_time_sec", T.DoubleType())])

TABLES = {
    "edge_txs": EDGE_TXS,
    "attempt_docs": DOCS,
    "result_docs": DOCS,
    "attempt_rows": ATTEMPT_ROWS,
    "result_rows": RESULT_ROWS,
    "fetched_docs": FETCHED_DOCS,
    "publishers": PUBLISHERS,
    "chain_block_times": CHAIN_BLOCK_TIMES,
}

# Element specs by topic label: text fields and measures, as exploded from document content.
ELEMENT_SPECS = {
    "indexer": (ATTEMPT_TEXT_FIELDS, ATTEMPT_MEASURES),
    "query": (RESULT_TEXT_FIELDS, RESULT_MEASURES),
}

# Typed-row tables written by ingestion keep the stored layout but hold measures as doubles.
TYPED_ROWS = {
    "indexer": rows_schema(ATTEMPT_TEXT_FIELDS, ATTEMPT_MEASURES, T.DoubleType()),
    "query": rows_schema(RESULT_TEXT_FIELDS, RESULT_MEASURES, T.DoubleType()),
}

DESCRIPTIONS = {
    "edge_txs": "Top-level transactions to the feed contract, undecoded: selector, ABI input and sender.",
    "attempt_docs": "Stored indexer-attempt documents, one per (block, CID); log_index is a storage slot.",
    "result_docs": "Stored query-result documents, one per (block, CID); log_index is a storage slot.",
    "attempt_rows": "One typed row per element of a stored attempt document (allocation x bucket).",
    "result_rows": "One typed row per element of a stored result document (deployment, chain, gateway x bucket).",
    "fetched_docs": "Landed fetch attempts for documents not yet stored, with content and recorded digest.",
    "publishers": "The publisher allowlist, lower-case addresses.",
    "chain_block_times": "Seconds per block by lower-case chain name.",
}
