"""Document ingestion: attach fetched content to references, prove it against its digest, refuse
documents that do not fit the declared columns, and explode the rest into typed rows.

Content is the heaviest data the feed has (megabytes per five-minute document), so it moves at most
once: the references (a few hundred a day) are joined to the chosen fetch of each CID, and every later
step works row-locally on the content with built-in JSON/Variant expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.config import DEFAULT, FeedConfig
from feedlens.operators.provenance import union_all
from feedlens.sources.schemas import ELEMENT_SPECS, EPOCH_FIELDS

REF_KEY = ["topic", "block_number", "cid"]

# Storage slot of a newly stored document: unique within its block and ordered like the naming call's
# (log_index, position in the payload). Payload positions stay far below 2^20.
SLOT_BASE = 1_000_000
SLOT_STRIDE = 1 << 20


def document_slot(source_log_index="source_log_index", position="position") -> Column:
    return F.lit(SLOT_BASE) + F.col(source_log_index) * F.lit(SLOT_STRIDE) + F.col(position).cast("long")


def stored_keys(attempt_docs: DataFrame, result_docs: DataFrame) -> DataFrame:
    """(topic, block_number, cid) of every stored document row, verified or not."""
    return union_all(
        d.select(F.lit(label).alias("topic"), "block_number", "cid")
        for label, d in (("indexer", attempt_docs), ("query", result_docs))
    )


def earliest_ok_fetch(fetched: DataFrame) -> DataFrame:
    """Per CID, its earliest successful fetch (identical repeated rows count once)."""
    ok = fetched.filter(F.col("status") == F.lit("ok"))
    first = ok.groupBy("cid").agg(F.min(F.struct("fetched_at", "content", "content_sha256")).alias("f"))
    return first.select("cid", "f.fetched_at", "f.content", "f.content_sha256")


CID_BUCKETS = 64


def cid_bucket(cid="cid") -> Column:
    """A stable hash bucket of a CID; landed fetches are partitioned by it."""
    return F.pmod(F.xxhash64(F.col(cid)), F.lit(CID_BUCKETS)).cast("int")


def fetches_of(fetched: DataFrame, cids: DataFrame) -> DataFrame:
    """Fetches of the given CIDs. When the fetches are stored partitioned by ``cid_bucket``, the join on
    it lets Spark prune every bucket holding none of the CIDs, so old content is not even scanned."""
    keys = cids.select("cid").distinct().withColumn("cid_bucket", cid_bucket())
    if "cid_bucket" not in fetched.columns:
        fetched = fetched.withColumn("cid_bucket", cid_bucket())
    return fetched.join(keys, ["cid_bucket", "cid"], "left_semi").drop("cid_bucket")


def resolved_references(refs: DataFrame, attempt_docs: DataFrame, result_docs: DataFrame, fetched: DataFrame) -> DataFrame:
    """References not yet stored, with the earliest ok fetch of their CID; keeps the payload position."""
    remaining = refs.join(stored_keys(attempt_docs, result_docs), REF_KEY, "left_anti")
    # Only fetches of still-unstored CIDs carry their content into the shuffle that picks the earliest.
    wanted = fetches_of(fetched, remaining)
    joined = remaining.join(earliest_ok_fetch(wanted), "cid", "left")
    state = F.when(F.col("content").isNotNull(), F.lit("fetched")).otherwise(F.lit("pending"))
    return joined.select(
        "topic", "block_number", "cid", "source_log_index", "position", "bucket_end", "tx_from",
        "fetched_at", "content", "content_sha256", state.alias("state"),
    )


def resolve_documents(refs, attempt_docs, result_docs, fetched) -> DataFrame:
    return resolved_references(refs, attempt_docs, result_docs, fetched).select(
        "topic", "block_number", "cid", "source_log_index", "fetched_at", "content", "content_sha256", "state"
    )


def array_length(content="content") -> Column:
    """Number of elements when the text is a JSON array, else NULL (objects and broken JSON too)."""
    return F.json_array_length(F.col(content)).cast("long")


def with_verification(resolved: DataFrame) -> DataFrame:
    """Fetched references with ``verified`` (SHA-256 of the UTF-8 bytes against the recorded digest,
    case ignored; false without a digest) and ``elements``."""
    digest = F.lower(F.sha2(F.col("content"), 256)) == F.lower(F.col("content_sha256"))
    return resolved.filter(F.col("state") == F.lit("fetched")).select(
        "*", F.coalesce(digest, F.lit(False)).alias("verified"), array_length().alias("elements")
    )


def verify_documents(resolved: DataFrame) -> DataFrame:
    return with_verification(resolved).select(
        "topic", "block_number", "cid", "source_log_index", "fetched_at", "verified", "elements"
    )


_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _kind(obj: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{field}", "variant"))


def _element_fits(e: Column, label: str) -> Column:
    """An element fits when it is an object, text fields are strings or null, epochs are non-negative
    integers, and measures are numbers or null; absent fields fit."""
    text_fields, measures = ELEMENT_SPECS[label]
    ok = F.try_variant_get(e, "$", "map<string,variant>").isNotNull()
    for f in text_fields:
        k = _kind(e, f)
        ok = ok & (k.isNull() | k.isin("STRING", "VOID"))
    for f in EPOCH_FIELDS:
        k = _kind(e, f)
        ok = ok & (k.isNull() | (k.isin(*_INTEGER_KINDS) & (F.try_variant_get(e, f"$.{f}", "bigint") >= 0)))
    for f in measures:
        k = _kind(e, f)
        ok = ok & (k.isNull() | k.isin("VOID", "DOUBLE", "FLOAT", *_INTEGER_KINDS) | k.startswith("DECIMAL"))
    return ok


def _fits_for(label: str):
    def fits(e: Column) -> Column:
        return _element_fits(e, label)

    return fits


def elements_of(content="content") -> Column:
    return F.try_variant_get(F.try_parse_json(F.col(content)), "$", "array<variant>")


def refusal_reason(label_col: str, cfg: FeedConfig = DEFAULT) -> Column:
    """First failing rule of a verified document: not_array, too_many_rows, bad_field; NULL if accepted.
    The element cap is checked before any element is parsed."""
    n = F.col("elements")
    reason = F.when(n.isNull(), F.lit("not_array"))
    for label, cap in cfg.max_rows.items():
        reason = reason.when((F.col(label_col) == F.lit(label)) & (n > F.lit(cap)), F.lit("too_many_rows"))
    for label in ELEMENT_SPECS:
        fits = F.forall(elements_of(), _fits_for(label))
        reason = reason.when((F.col(label_col) == F.lit(label)) & ~F.coalesce(fits, F.lit(False)), F.lit("bad_field"))
    return reason


def with_refusal(verified: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    return verified.filter(F.col("verified")).withColumn("reason", refusal_reason("topic", cfg))


def refused_documents(verified: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Verified documents refused whole, with the reason and array length."""
    return with_refusal(verified, cfg).filter(F.col("reason").isNotNull()).select(
        "topic", "block_number", "cid", "reason", "elements"
    )


def refusal_counts(refused: DataFrame) -> DataFrame:
    return refused.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("documents"))


def accepted_documents(verified: DataFrame, cfg: FeedConfig = DEFAULT) -> DataFrame:
    return with_refusal(verified, cfg).filter(F.col("reason").isNull())


def explode_documents(accepted: DataFrame, label: str) -> DataFrame:
    """One typed row per element of each accepted document of ``label``, with lineage columns."""
    text_fields, measures = ELEMENT_SPECS[label]
    docs = accepted.filter(F.col("topic") == F.lit(label))
    rows = docs.select(
        "block_number", "cid", "source_log_index", document_slot().alias("document_log_index"),
        F.posexplode(elements_of()).alias("element", "e"),
    )
    return rows.select(
        "block_number", "cid", "source_log_index", "document_log_index",
        F.col("element").cast("long").alias("element"),
        *[F.try_variant_get("e", f"$.{f}", "string").alias(f) for f in text_fields],
        *[F.try_variant_get("e", f"$.{f}", "bigint").alias(f) for f in EPOCH_FIELDS],
        *[F.try_variant_get("e", f"$.{m}", "double").alias(m) for m in measures],
    )


def daily_from_documents(fetched: DataFrame, refs: DataFrame, day, cfg: FeedConfig = DEFAULT) -> DataFrame:
    """Ten indexer-day figures straight from raw attempt content, sharing no code path with the stored
    feed: no trust filter and no de-duplication. A document counts when it is a non-empty array whose
    first element starts on the day; numeric strings count as numbers."""
    lo = F.unix_date(F.lit(day).cast("date")).cast("long") * F.lit(86_400)
    hi = lo + F.lit(86_400)
    cids = refs.filter(F.col("topic") == F.lit("indexer")).select("cid").distinct()
    docs = earliest_ok_fetch(fetches_of(fetched, cids)).select("cid", elements_of().alias("arr"))
    first_start = F.try_variant_get(F.col("arr")[0], "$.start_epoch", "bigint")
    used = docs.filter((F.size("arr") > 0) & (first_start >= lo) & (first_start < hi))

    def number(f):
        return F.try_variant_get("e", f"$.{f}", "double")

    elems = used.select(F.explode("arr").alias("e")).select(
        F.lower(F.try_variant_get("e", "$.indexer_wallet", "string")).alias("indexer"),
        F.try_variant_get("e", "$.start_epoch", "bigint").alias("start_epoch"),
        number("query_count").alias("qc"),
        F.coalesce(number("num_indexer_200_responses"), number("proportion_indexer_200_responses") * number("query_count")).alias("n200"),
        (number("avg_indexer_latency_ms") * number("query_count")).alias("latw"),
        (number("avg_indexer_blocks_behind") * number("query_count")).alias("bbw"),
        number("total_query_fees").alias("fees"),
    ).filter((F.col("start_epoch") >= lo) & (F.col("start_epoch") < hi))
    per_bucket = elems.groupBy("indexer", "start_epoch").agg(
        F.sum("qc").alias("query_count"), F.sum("n200").alias("num_200"),
        F.sum("latw").alias("latw"), F.sum("bbw").alias("bbw"), F.sum("fees").alias("fees"),
    )
    # Judged here on its own terms, so that a fault in the stored feed's judgement shows.
    enough = F.col("query_count") >= cfg.min_queries
    bad = enough & (F.col("num_200") < cfg.bad_below * F.col("query_count"))
    rank = F.struct(F.coalesce(F.try_divide("num_200", "query_count"), F.lit(float("inf"))).alias("rate"), F.col("start_epoch").alias("start"))
    per_indexer = per_bucket.groupBy("indexer").agg(
        F.sum("query_count").alias("query_count"), F.sum("num_200").alias("num_200"),
        F.sum("latw").alias("latw"), F.sum("bbw").alias("bbw"), F.sum("fees").alias("total_query_fees"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum(bad.cast("long")).alias("bad"), F.min(F.when(enough, rank)).alias("worst"),
    )
    n_docs = used.agg(F.count(F.lit(1)).alias("documents"))

    def ratio(a):
        return F.when(F.col("query_count") != 0, F.col(a) / F.col("query_count"))

    return per_indexer.crossJoin(F.broadcast(n_docs)).select(
        "indexer", "query_count", "num_200",
        ratio("num_200").alias("success_rate"), ratio("latw").alias("latency_ms"), ratio("bbw").alias("blocks_behind"),
        "total_query_fees", "buckets", F.coalesce("bad", F.lit(0)).alias("bad_buckets"), F.col("worst.start").alias("worst_bucket_start"), "documents",
    )


def ingest_summary(
    refs: DataFrame, attempt_docs: DataFrame, result_docs: DataFrame, resolved: DataFrame,
    verified: DataFrame, refused: DataFrame, rejected: DataFrame, attempt_rows: DataFrame,
    result_rows: DataFrame, cfg: FeedConfig = DEFAULT,
) -> DataFrame:
    """Per topic: references and how they fared, typed rows of stored documents, distinct senders."""
    docs = union_all(
        d.select(F.lit(label).alias("topic"), "block_number", "cid", (F.col("verified") == F.lit("true")).alias("ok"))
        for label, d in (("indexer", attempt_docs), ("query", result_docs))
    )
    doc_flags = docs.groupBy(*REF_KEY).agg(F.max("ok").alias("ok"))
    ref_side = refs.join(doc_flags, REF_KEY, "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("references"),
        F.count_if(F.col("ok").isNotNull()).alias("stored"),
        F.count_if(F.col("ok")).alias("verified"),
        F.count_distinct("tx_from").alias("senders"),
    )
    typed = union_all(
        r.join(d.select("block_number", F.col("log_index").alias("document_log_index")).distinct(),
               ["block_number", "document_log_index"], "left_semi")
        .groupBy(F.lit(label).alias("topic")).agg(F.count(F.lit(1)).alias("rows"))
        for label, r, d in (("indexer", attempt_rows, attempt_docs), ("query", result_rows, result_docs))
    )
    counts = [
        resolved.filter(F.col("state") == F.lit("pending")).groupBy("topic").agg(F.count(F.lit(1)).alias("pending")),
        verified.filter(~F.col("verified")).groupBy("topic").agg(F.count(F.lit(1)).alias("unproven")),
        refused.groupBy("topic").agg(F.count(F.lit(1)).alias("refused")),
        rejected.groupBy("topic").agg(F.count(F.lit(1)).alias("rejected")),
        typed,
        ref_side,
    ]
    out = refs.sparkSession.createDataFrame([(t,) for t in cfg.labels], "topic string")
    for c in counts:
        out = out.join(c, "topic", "left")
    cols = ["references", "stored", "verified", "pending", "unproven", "refused", "rejected", "rows", "senders"]
    return out.select("topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
