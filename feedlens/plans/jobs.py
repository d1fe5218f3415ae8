"""One job per query: ``job(spark, root)`` reads the feed's tables under ``root`` and returns the result.

Jobs use the production defaults of :class:`feedlens.config.FeedConfig`. Where a query takes a day or
a day range, it is an optional argument; by default the job takes the latest days with figures. Either
way only the rows of those days are read. Jobs whose product is a stored table write
it under the session's checkpoint folder and return the scan of what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import SECONDS_PER_DAY
from feedlens.operators import accounting, analysis, calls, checks, dedup, documents, health, outages, peers, reads, rollups
from feedlens.operators.provenance import in_calendar_rows
from feedlens.plans import ingest, publishing
from feedlens.plans import stored_days as days
from feedlens.plans.feed import Feed
from feedlens.session import run_folder
from feedlens.sources import files, schemas, store
from feedlens.sources.sinks import materialize
from feedlens.sources.tables import FeedTables
from feedlens.streaming.daily import days_feed


def feed(spark: SparkSession, root: str) -> Feed:
    return Feed.load(spark, root)


def latest_figures_day(f: Feed):
    """The latest UTC day with kept attempt rows (None for an empty feed). Every bucket with trusted rows keeps
    some, so no bucket has to be ranked; and only the newest days are read, unless none of their rows count."""
    rows = in_calendar_rows(f.tables.attempt_rows, f.cfg)
    first, newest = rows.agg(F.min("start_epoch"), F.max("start_epoch")).first()
    span, found = 7 * SECONDS_PER_DAY, None
    while newest is not None and found is None:
        recent = f.tables.replace(attempt_rows=rows.filter(F.col("start_epoch") > newest - span))
        found = Feed(recent, f.cfg).trusted_attempts.agg(F.max("day")).first()[0]
        if newest - span < first:
            break
        span *= 8
    return found


def feed_of_days(f: Feed, first: dt.date, last: dt.date) -> Feed:
    """The feed with the attempt rows of the given days alone, on which their figures depend."""
    return days_feed(f.tables, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)], f.cfg)


# Calls and postings
def contract_calls(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).calls


def decode_calls(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).decoded


def document_refs(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).refs


def published_calls(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).published


def postings(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).postings


def publisher_activity(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return calls.publisher_activity(f.decoded, f.tables.publishers, f.cfg)


RECENT_CALLS = 20


def recent_calls(spark: SparkSession, root: str) -> DataFrame:
    return calls.recent_calls(feed(spark, root).calls, RECENT_CALLS)


def entity_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Looks up the newest call by its id, found with a one-row top-1."""
    f = feed(spark, root)
    newest = f.calls.select(calls.call_id().alias("id")).orderBy(
        F.col("id").desc()
    ).first()
    return calls.entity_by_id(f.calls, newest["id"] if newest else "")


# Documents and trust
def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).stored


def rejected_documents(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).rejected


def trusted_attempts(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).trusted_attempts


def trusted_results(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).trusted_results


def indexer_attempts(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).indexer_attempts


def query_results(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).query_results


def duplicate_bucket_audit(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return dedup.duplicate_bucket_audit(f.trusted_attempts, f.trusted_results)


# Rollups
def allocation_bucket(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).allocation_bucket


def allocation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Writes the allocation-day table partitioned by day and returns its scan."""
    return materialize(feed(spark, root).allocation_daily, "allocation_daily", ["day"])


def indexer_bucket(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).indexer_bucket


def indexer_daily(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: writes the indexer-day table partitioned by day and returns its scan."""
    return materialize(feed(spark, root).indexer_daily, "indexer_daily", ["day"])


def deployment_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).deployment_daily


def gateway_result_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.gateway_result_daily(feed(spark, root).query_results)


def chain_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.chain_daily(feed(spark, root).allocation_daily)


def gateway_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.gateway_daily(feed(spark, root).allocation_daily)


# Lag
def indexer_deployment_lag(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).deployment_lag


def deployment_lag_floor(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).lag_floor


def seconds_behind(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).seconds_behind


def indexer_seconds_behind(spark: SparkSession, root: str) -> DataFrame:
    """Writes the indexer-day lag table partitioned by day and returns its scan."""
    return materialize(feed(spark, root).indexer_seconds_behind, "indexer_seconds_behind", ["day"])


# Feed health
def latest_posted_day(f: Feed):
    """The latest UTC day with an indexer posting (a one-row aggregate over postings)."""
    return f.postings.filter(F.col("topic") == F.lit("indexer")).agg(F.max("day")).first()[0]


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return health.feed_freshness(f.postings, f.stored, f.cfg)


def day_resolution(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return health.day_resolution(f.postings, f.stored)


def posting_gaps(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return health.posting_gaps(f.postings, f.cfg.bucket_seconds)


def day_finality(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return health.day_finality(health.day_resolution(f.postings, f.stored), f.postings)


def posting_delays(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return health.posting_delays(f.postings, f.cfg)


def open_postings(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return health.open_postings(f.postings, f.stored, f.tables.fetched_docs)


def publish_final_days(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the daily tables of the final days into a new folder and returns the state of every day."""
    return publishing.publish_final_days(feed(spark, root), run_folder(spark, "published"))


# Checks
def account_for_rows(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return accounting.account_for_rows(f.tables, f.published, f.cfg)


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return checks.check_freshness(health.feed_freshness(f.postings, f.stored, f.cfg), f.indexer_attempts, f.query_results)


def check_day_resolution(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return checks.check_day_resolution(health.day_resolution(f.postings, f.stored), f.indexer_attempts, f.query_results)


def check_day_complete(spark: SparkSession, root: str) -> DataFrame:
    """Checks the latest posted day against the expected 288 buckets per topic."""
    f = feed(spark, root)
    day = latest_posted_day(f)
    return checks.check_day_complete(health.day_resolution(f.postings, f.stored), day, f.cfg.expected_buckets_per_day)


# Ingestion
def _ingest_parts(spark: SparkSession, root: str):
    f = feed(spark, root)
    resolved = documents.resolved_references(f.refs, f.tables.attempt_docs, f.tables.result_docs, f.tables.fetched_docs)
    verified = documents.with_verification(resolved)
    return f, resolved, verified


def resolve_documents(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    t = f.tables
    return documents.resolve_documents(f.refs, t.attempt_docs, t.result_docs, t.fetched_docs)


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    _, resolved, _ = _ingest_parts(spark, root)
    return documents.verify_documents(resolved)


def refused_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the refused documents and their counts per topic and reason; returns the documents."""
    f, _, verified = _ingest_parts(spark, root)
    refused = materialize(documents.refused_documents(verified, f.cfg), "refused_documents")
    materialize(documents.refusal_counts(refused), "refusal_counts")
    return refused


def refusal_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many documents were refused, per topic and reason."""
    f, _, verified = _ingest_parts(spark, root)
    return documents.refusal_counts(documents.refused_documents(verified, f.cfg))


def explode_attempt_documents(spark: SparkSession, root: str) -> DataFrame:
    f, _, verified = _ingest_parts(spark, root)
    return documents.explode_documents(documents.accepted_documents(verified, f.cfg), "indexer")


def explode_result_documents(spark: SparkSession, root: str) -> DataFrame:
    f, _, verified = _ingest_parts(spark, root)
    return documents.explode_documents(documents.accepted_documents(verified, f.cfg), "query")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    f, resolved, verified = _ingest_parts(spark, root)
    t = f.tables
    refused = documents.refused_documents(verified, f.cfg)
    return documents.ingest_summary(
        f.refs, t.attempt_docs, t.result_docs, resolved, verified, refused, f.rejected, t.attempt_rows, t.result_rows, f.cfg
    )


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Ingests into a new store under the checkpoint folder and returns each reference's status."""
    return ingest.ingest_feed(FeedTables.load(spark, root), run_folder(spark, "feed-store"))


def daily_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Recomputes the latest posted day from raw content."""
    f = feed(spark, root)
    return documents.daily_from_documents(f.tables.fetched_docs, f.refs, latest_posted_day(f), f.cfg)


def _ingested_feed(spark: SparkSession, root: str) -> Feed:
    tables = FeedTables.load(spark, root)
    store_root = run_folder(spark, "feed-store")
    ingest.ingest_feed(tables, store_root)
    return Feed(ingest.with_store(tables, store_root))


def parity_check(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the landed feed, then reconciles the latest posted day against the recomputation."""
    f = _ingested_feed(spark, root)
    day = latest_posted_day(f)
    expected = documents.daily_from_documents(f.tables.fetched_docs, f.refs, day, f.cfg)
    return checks.parity_check(expected, f.indexer_daily, day)


def write_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stores the feed's documents with their typed rows in a new store run (rows first, then the
    document records, then the commit marker) and returns what a reader of the store sees: each
    committed document with its typed-row count."""
    tables = FeedTables.load(spark, root)
    store_root = run_folder(spark, "document-store")
    store.write_documents(tables, store_root)
    return store.visible_documents(spark, store_root)


# Analyses
NO_DAY = dt.date(1970, 1, 1)


def _days(f: Feed, first: dt.date | None, last: dt.date | None) -> tuple[dt.date, dt.date]:
    """The asked days; by default the seven that end on the latest day with figures."""
    last = last or latest_figures_day(f) or NO_DAY
    return first or last - dt.timedelta(days=6), last


def daily_leaderboard(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The full ranking for a day, by default the latest with figures."""
    f = feed(spark, root)
    day = day or latest_figures_day(f) or NO_DAY
    return analysis.daily_leaderboard(feed_of_days(f, day, day).indexer_daily, day)


def lag_leaderboard(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = feed(spark, root)
    day = day or latest_figures_day(f) or NO_DAY
    return analysis.lag_leaderboard(feed_of_days(f, day, day).indexer_seconds_behind, day)


def indexer_day_report(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return analysis.indexer_day_report(f.indexer_daily, f.indexer_seconds_behind)


def deployment_day_overview(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return analysis.deployment_day_overview(f.deployment_lag, f.deployment_daily, f.lag_floor)


def served_share(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return analysis.served_share(f.allocation_daily, f.deployment_daily)


def allocation_period_rollup(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    f = feed(spark, root)
    first, last = _days(f, first, last)
    return analysis.allocation_period_rollup(feed_of_days(f, first, last).allocation_daily, first, last)


def indexer_period_rollup(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    f = feed(spark, root)
    first, last = _days(f, first, last)
    f = feed_of_days(f, first, last)
    return analysis.indexer_period_rollup(f.allocation_daily, f.indexer_daily, first, last)


def rolling_indexer_quality(spark: SparkSession, root: str) -> DataFrame:
    return analysis.rolling_indexer_quality(feed(spark, root).allocation_daily)


def indexer_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return analysis.indexer_day_over_day(feed(spark, root).indexer_daily)


def worst_buckets_top(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return analysis.worst_buckets_top(f.indexer_bucket, 10, f.cfg)


def allocation_changes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.allocation_changes(feed(spark, root).allocation_daily)


def bad_bucket_streaks(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return analysis.bad_bucket_streaks(f.indexer_bucket, f.cfg)


def latency_profile(spark: SparkSession, root: str) -> DataFrame:
    return analysis.latency_profile(feed(spark, root).indexer_attempts)


def bad_bucket_peers(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    # Written once: otherwise each task would choose documents and sum allocations for every use of them at a time.
    attempts = dedup.indexer_attempts(dedup.deal_buckets(f.trusted_attempts, f.tables.attempt_rows.count()))
    buckets = materialize(rollups.allocation_bucket(attempts).select(*rollups.ALLOCATION, *peers.BUCKET, "query_count", "num_200"), "allocation-buckets")
    return peers.bad_bucket_peers(buckets, rollups.indexer_bucket(buckets), f.cfg)


def deployment_outages(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return outages.deployment_outages(f.query_results, f.indexer_attempts, f.cfg)


def export_daily_json(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Exports days as one JSON object each, by default the last seven with figures; returns the exported rows."""
    f = feed(spark, root)
    first, last = _days(f, first, last)
    f = feed_of_days(f, first, last)
    rows = materialize(files.daily_export_rows(f.indexer_daily, f.indexer_attempts, first, last), "daily_export_rows")
    files.export_daily_json(rows, run_folder(spark, "daily-json"))
    return rows


# Reads
def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the landed feed into a new store and returns the table of days kept beside it."""
    store_root = run_folder(spark, "feed-store")
    days.ingest_and_count_days(FeedTables.load(spark, root), store_root)
    return days.read_stored_days(spark, store_root)


def rows_for_days(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    f = feed(spark, root)
    return reads.rows_for_days(f.tables.attempt_rows, *_days(f, first, last), f.cfg)


def stored_day_span(f: Feed):
    """First and last UTC day any stored row starts on, within the calendar."""
    cfg = f.cfg
    epochs = f.tables.attempt_rows.select("start_epoch").unionByName(f.tables.result_rows.select("start_epoch"))
    lo, hi = epochs.filter(F.col("start_epoch").between(cfg.calendar_first_epoch, cfg.calendar_last_epoch)).agg(
        F.min("start_epoch"), F.max("start_epoch")
    ).first()
    if lo is None:
        return dt.date(2001, 9, 10), dt.date(2001, 9, 10)
    epoch = dt.date(1970, 1, 1)
    return epoch + dt.timedelta(days=lo // 86_400), epoch + dt.timedelta(days=hi // 86_400)


def day_bounds(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    return reads.day_bounds(f.tables.attempt_rows, f.tables.result_rows, *stored_day_span(f), f.cfg)


def view_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Registers the base tables and the derived relations as temporary views and lists them."""
    f = feed(spark, root)
    relations = {name: (getattr(f.tables, name), "table", text) for name, text in schemas.DESCRIPTIONS.items()}
    for name, text in DERIVED_VIEWS.items():
        relations[name] = (getattr(f, name), "view", text)
    return reads.view_catalog(spark, relations)


DERIVED_VIEWS = {
    "calls": "Calls to the feed contract from its start block, once each.",
    "decoded": "Submit calls with their decoded payload.",
    "published": "Submit calls sent by a listed publisher.",
    "postings": "Listed publishers' postings: topic, CID, bucket start and day.",
    "refs": "Document references planned once per (topic, block, CID), any sender.",
    "stored": "Stored documents passing the verification switch.",
    "rejected": "Stored documents no listed publisher named, with row counts.",
    "trusted_attempts": "Typed attempt rows of trusted documents within the calendar.",
    "trusted_results": "Typed result rows of trusted documents within the calendar.",
    "indexer_attempts": "Every row of each bucket's first trusted attempt document.",
    "query_results": "Every row of each bucket's first trusted result document.",
    "allocation_bucket": "Sums per allocation and bucket, with query-weighted numerators.",
    "allocation_daily": "Daily figures per allocation.",
    "indexer_bucket": "Bucket totals per indexer.",
    "indexer_daily": "Daily figures per indexer.",
    "deployment_daily": "Gateway-side daily totals per deployment, chain and gateway.",
    "deployment_lag": "Per indexer, deployment, chain and day: blocks and seconds behind.",
    "lag_floor": "Credible peer floor per deployment, chain and day.",
    "seconds_behind": "Lag beyond the peer floor per indexer, deployment, chain and day.",
    "indexer_seconds_behind": "Per indexer and day: query-weighted lag beyond peers and shares.",
}


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every check for the latest posted day, over the feed as ingestion leaves it."""
    f = _ingested_feed(spark, root)
    day = latest_posted_day(f)
    resolution = health.day_resolution(f.postings, f.stored)
    expected = documents.daily_from_documents(f.tables.fetched_docs, f.refs, day, f.cfg)
    return checks.run_checks(
        checks.check_freshness(health.feed_freshness(f.postings, f.stored, f.cfg), f.indexer_attempts, f.query_results),
        checks.check_day_resolution(resolution, f.indexer_attempts, f.query_results),
        checks.check_day_complete(resolution, day, f.cfg.expected_buckets_per_day),
        checks.parity_check(expected, f.indexer_daily, day),
    )
