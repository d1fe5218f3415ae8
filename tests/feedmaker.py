"""Builders for small made-up feeds used by the tests. Addresses, hashes and CIDs here are invented."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from feedlens.config import DEFAULT, INDEXER_TOPIC, QUERY_TOPIC
from feedlens.sources import schemas
from feedlens.sources.tables import FeedTables

PUBLISHER = "0x" + "ab" * 20
STRANGER = "0x" + "cd" * 20
T0 = 1_788_739_200  # 2026-09-07 00:00 UTC
BLOCK0 = 45_000_000  # blocks in the tests count from here, past the contract's start block


def abi_bytes(data: bytes) -> str:
    """ABI encoding of one ``bytes`` argument: offset word 32, length word, data padded to 32."""
    padded = data + b"\0" * (-len(data) % 32)
    return "0x" + (32).to_bytes(32, "big").hex() + len(data).to_bytes(32, "big").hex() + padded.hex()


def payload(*objs) -> bytes:
    body = objs[0] if len(objs) == 1 else list(objs)
    return json.dumps(body).encode()


def posting(topic: str, cid: str, bucket_end: int) -> dict:
    return {"topic": topic, "hash": cid, "timestamp": bucket_end}


class Feed:
    """Accumulates rows of the eight base tables."""

    def __init__(self):
        self.edge_txs, self.attempt_docs, self.result_docs = [], [], []
        self.attempt_rows, self.result_rows, self.fetched_docs = [], [], []
        self.seq = 0

    def _next(self) -> int:
        self.seq += 1
        return self.seq

    def call(self, block: int, log_index: int, sender: str, data: bytes | str, selector="0x53b73447", block_time=None):
        inp = data if isinstance(data, str) else abi_bytes(data)
        block += BLOCK0
        self.edge_txs.append(
            (block, f"0xb{block}", block_time or T0 + block - BLOCK0, f"0xt{block}-{log_index}", log_index,
             DEFAULT.contract, self._next(), selector, inp, sender)
        )

    def post(self, block: int, log_index: int, sender: str, *objs, block_time=None):
        self.call(block, log_index, sender, payload(*objs), block_time=block_time)

    def document(self, label: str, block: int, slot: int, cid: str, source_log_index: int, elements: list[dict], verified="true"):
        docs = self.attempt_docs if label == "indexer" else self.result_docs
        block += BLOCK0
        docs.append((block, f"0xb{block}", T0 + block - BLOCK0, f"0xt{block}", slot, DEFAULT.contract, self._next(), cid, "", verified))
        text_fields, measures = schemas.ELEMENT_SPECS[label]
        rows = self.attempt_rows if label == "indexer" else self.result_rows
        for i, e in enumerate(elements):
            rows.append(
                (block, f"0xb{block}", T0 + block - BLOCK0, f"0xt{block}", slot, DEFAULT.contract, self._next(), cid, slot,
                 source_log_index, i, *[e.get(f) for f in text_fields], e.get("start_epoch"), e.get("end_epoch"),
                 *["" if e.get(m) is None else str(e.get(m)) for m in measures])
            )

    def fetch(self, cid: str, fetched_at, status: str, content: str | None, digest: str | None):
        self.fetched_docs.append((cid, fetched_at, status, content, digest))

    def tables(self, spark: SparkSession) -> FeedTables:
        def frame(name, rows) -> DataFrame:
            return spark.createDataFrame(rows, schemas.TABLES[name])

        return FeedTables(
            edge_txs=frame("edge_txs", self.edge_txs),
            attempt_docs=frame("attempt_docs", self.attempt_docs),
            result_docs=frame("result_docs", self.result_docs),
            attempt_rows=frame("attempt_rows", self.attempt_rows),
            result_rows=frame("result_rows", self.result_rows),
            fetched_docs=frame("fetched_docs", self.fetched_docs),
            publishers=frame("publishers", [(PUBLISHER, "made-up publisher")]),
            chain_block_times=frame("chain_block_times", [("base", 2.0), ("mainnet", 12.0)]),
        )


def attempt(indexer, deployment, start, q, n200, lat=10.0, bb=1.0, chain="base", gateway="gw1", fees=0.5, proportion=None):
    return {
        "indexer_wallet": indexer, "indexer_url": "https://ix.example", "subgraph_deployment_ipfs_hash": deployment,
        "chain": chain, "gateway_id": gateway, "start_epoch": start, "end_epoch": start + 300,
        "query_count": q, "num_indexer_200_responses": n200, "proportion_indexer_200_responses": proportion,
        "avg_indexer_latency_ms": lat, "avg_indexer_blocks_behind": bb, "total_query_fees": fees,
    }


TOPICS = {"indexer": INDEXER_TOPIC, "query": QUERY_TOPIC}
