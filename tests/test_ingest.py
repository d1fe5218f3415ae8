"""Document ingestion: digests, refusals, typed rows, and a store that survives reruns and stops.
Documents, digests and CIDs here are made up."""

import datetime as dt
import hashlib
import json

from feedlens.config import FeedConfig
from feedlens.operators import documents
from feedlens.plans.feed import Feed as FeedPlan
from tests.feedmaker import PUBLISHER, STRANGER, T0, TOPICS, Feed, attempt, posting

AT = dt.datetime(2026, 9, 7, 1, 0, 0)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def landed_feed() -> Feed:
    f = Feed()
    good = json.dumps([attempt("0xAA", "Qm1", T0, 100, 90), attempt("0xBB", "Qm1", T0, 60, 30)])
    mistyped = json.dumps([{**attempt("0xAA", "Qm1", T0 + 300, 100, 90), "query_count": "100"}])
    big = json.dumps([attempt("0xAA", "Qm1", T0 + 600, 1, 1)] * 5)
    f.post(10, 0, PUBLISHER, posting(TOPICS["indexer"], "good", T0 + 300))
    f.post(11, 0, PUBLISHER, posting(TOPICS["indexer"], "mistyped", T0 + 600))
    f.post(12, 0, PUBLISHER, posting(TOPICS["indexer"], "big", T0 + 900))
    f.post(13, 0, PUBLISHER, posting(TOPICS["indexer"], "damaged", T0 + 1200))
    f.post(14, 0, PUBLISHER, posting(TOPICS["indexer"], "never", T0 + 1500))
    f.post(15, 0, STRANGER, posting(TOPICS["indexer"], "object", T0 + 1800))
    f.fetch("good", AT, "timeout", None, None)
    f.fetch("good", AT + dt.timedelta(minutes=5), "ok", good, sha(good).upper())
    f.fetch("good", AT + dt.timedelta(minutes=5), "ok", good, sha(good).upper())
    f.fetch("mistyped", AT, "ok", mistyped, sha(mistyped))
    f.fetch("big", AT, "ok", big, sha(big))
    f.fetch("damaged", AT, "ok", good[:-3], sha(good))
    f.fetch("object", AT, "ok", '{"a": 1}', sha('{"a": 1}'))
    f.fetch("nobody", AT, "ok", good, sha(good))
    return f


SMALL_CAPS = FeedConfig(max_rows={"indexer": 4, "query": 4})


def test_verify_refuse_and_explode(spark):
    tables = landed_feed().tables(spark)
    plan = FeedPlan(tables, SMALL_CAPS)
    resolved = documents.resolved_references(plan.refs, tables.attempt_docs, tables.result_docs, tables.fetched_docs)
    states = {r.cid: r.state for r in resolved.collect()}
    assert states == {"good": "fetched", "mistyped": "fetched", "big": "fetched", "damaged": "fetched",
                      "never": "pending", "object": "fetched"}
    verified = documents.with_verification(resolved)
    assert {r.cid: r.verified for r in verified.collect()} == {
        "good": True, "mistyped": True, "big": True, "damaged": False, "object": True}
    refused = {r.cid: (r.reason, r.elements) for r in documents.refused_documents(verified, SMALL_CAPS).collect()}
    assert refused == {"mistyped": ("bad_field", 1), "big": ("too_many_rows", 5), "object": ("not_array", None)}
    rows = documents.explode_documents(documents.accepted_documents(verified, SMALL_CAPS), "indexer").collect()
    assert sorted((r.cid, r.element, r.indexer_wallet, r.query_count) for r in rows) == [
        ("good", 0, "0xAA", 100.0), ("good", 1, "0xBB", 60.0)]


def test_daily_from_documents_uses_every_document_of_the_day(spark):
    tables = landed_feed().tables(spark)
    plan = FeedPlan(tables)
    out = documents.daily_from_documents(tables.fetched_docs, plan.refs, dt.date(2026, 9, 7)).collect()
    got = {r.indexer: (r.query_count, r.num_200, r.buckets, r.documents) for r in out}
    # The mistyped document's quoted number counts; the damaged one is broken JSON and is skipped.
    assert got == {"0xaa": (200.0 + 5, 180.0 + 5, 3, 3), "0xbb": (60.0, 30.0, 1, 3)}


def test_resolution_states_use_block_time_deadlines(spark):
    from feedlens.streaming.jobs import resolution_states

    f = Feed()
    good = json.dumps([attempt("0xAA", "Qm1", T0, 100, 90)])
    # Made-up feed: four references posted at block times T0+10..T0+13, and a later call at T0+200,000.
    f.post(10, 0, PUBLISHER, posting(TOPICS["indexer"], "in-time", T0 + 300))
    f.post(11, 0, PUBLISHER, posting(TOPICS["indexer"], "too-late", T0 + 600))
    f.post(12, 0, PUBLISHER, posting(TOPICS["indexer"], "waiting", T0 + 900))
    f.post(13, 0, PUBLISHER, posting(TOPICS["indexer"], "stored", T0 + 1200))
    f.document("indexer", 13, 1_000_000, "stored", 0, [attempt("0xAA", "Qm1", T0 + 900, 1, 1)])
    f.fetch("in-time", dt.datetime(2026, 9, 7, 1, 0), "ok", good, sha(good))
    f.fetch("too-late", dt.datetime(2026, 9, 9, 12, 0), "ok", good, sha(good))
    f.post(200_000, 0, PUBLISHER, posting(TOPICS["query"], "later", T0 + 200_000), block_time=T0 + 200_000)
    states = {r.cid: (r.state, r.resolved_at) for r in resolution_states(f.tables(spark), 86_400).collect()}
    assert states["in-time"] == ("stored", dt.datetime(2026, 9, 7, 1, 0))
    assert states["too-late"] == ("given_up", None)
    assert states["waiting"] == ("given_up", None)
    assert states["stored"] == ("stored", None)
    assert states["later"] == ("pending", None)
