"""Settings of a service-quality feed: the contract, its topics and the thresholds the figures use.

Every operator takes a :class:`FeedConfig`; the defaults describe the production feed. The publisher
allowlist and the chain block times are data, read from their own tables, not settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Topic names the publisher posts, mapped to the short labels used in every output.
INDEXER_TOPIC = "gateway_indexer_attempt_qos_5_minutes_prod_v3"
QUERY_TOPIC = "gateway_query_result_qos_5_minutes_prod_v3"
TOPIC_LABELS = {INDEXER_TOPIC: "indexer", QUERY_TOPIC: "query"}

# First and last UTC day a typed row may start on (2001-09-10 .. 2286-11-19): start_epoch must have ten
# decimal digits, which drops zero epochs and epochs written in milliseconds.
CALENDAR_FIRST_EPOCH = 11_575 * 86_400
CALENDAR_LAST_EPOCH = 115_739 * 86_400 + 86_399


@dataclass(frozen=True)
class FeedConfig:
    """Constants and thresholds of one feed; every field has the production default."""

    contract: str = "0x7c1e5a90d2f4b3c86e0a9f17d5b2c4e6a8f03d91"
    start_block: int = 44_034_560
    submit_selector: str = "0x53b73447"
    topics: dict = field(default_factory=lambda: dict(TOPIC_LABELS))
    bucket_seconds: int = 300
    require_verified: bool = True
    # A bucket is judged (bad or worst) from min_queries queries; it is bad below bad_below success.
    min_queries: int = 50
    bad_below: float = 0.9
    # A peer is credible from credible_queries queries with a known lag; a floor needs min_peers of them.
    credible_queries: int = 100
    min_peers: int = 3
    lag_threshold_secs: int = 300
    # Element caps per document, by topic label.
    max_rows: dict = field(default_factory=lambda: {"indexer": 16_384, "query": 8_192})
    expected_buckets_per_day: int = 288
    calendar_first_epoch: int = CALENDAR_FIRST_EPOCH
    calendar_last_epoch: int = CALENDAR_LAST_EPOCH

    @property
    def labels(self) -> list[str]:
        return list(dict.fromkeys(self.topics.values()))


DEFAULT = FeedConfig()
