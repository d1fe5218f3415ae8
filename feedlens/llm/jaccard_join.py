"""Link texts whose sets of word n-grams have a high Jaccard similarity, exactly and without all pairs.

1. Texts with equal sets are one node.
2. The hashes of n-grams are cut into ranges, a few more than the n-grams in which two linked sets of that size
   can differ. So linked sets agree in whole ranges. Texts that agree in a range form a bucket. A range holds
   several n-grams, so a phrase that many texts share does not bring them together. Texts that consist mostly of
   common n-grams are also in the buckets of their first n-grams, in an order that has common ones last.
3. Each text is compared with one other, of those that are the smallest of a bucket the one it shares most
   buckets with. This joins most copies into groups.
4. Texts of one bucket that are in different groups are compared too, unless what they share of these n-grams
   proves them too different. Texts that are already connected are never compared. Large buckets are not joined
   into pairs: the texts of overlapping ones form a cluster, which is compared in blocks.
5. To compare texts, their hashes are cut into vertical fragments. Overlaps are counted in every fragment
   separately and then summed for each pair.

The result holds one row per text with the smallest key it can reach by links.

Defined results: a NULL or blank text has no n-grams and links with nothing; a text with fewer words than
an n-gram has is one n-gram; rows that repeat a key are one node with the links of all their texts; rows
without a key keep a NULL component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.shared_files import slices
from feedlens.llm.tables import BLANKS, UPPER, corpus_table
from feedlens.sources.sinks import materialize

_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@dataclass(frozen=True)
class JoinSettings:
    words: int = 4
    # Two sets link when 100 * intersection >= percent * union.
    percent: int = 85
    hubs: int = 192
    members_per_block: int = 1024
    # Texts of a bucket that are paired with each other; those of larger buckets are compared in blocks.
    paired: int = 32
    # Fragments that one task compares, from one large cluster or many small ones.
    rows_per_task: int = 4096
    # N-grams that occur in this many of about so many sampled texts count as common. Ranges that hold no others
    # are left out where enough remain, which makes fewer candidates but never loses one.
    sample: int = 5_000
    common: int = 3
    # Rows of keys that are broadcast at most, to find their texts or fragments; more are joined by a shuffle.
    broadcast_keys: int = 2_000_000


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD[0]
    return (values ^ (values >> np.uint64(29))) * _ODD[1]


_BASE = 0xD6E8FEB86659FD93
# 1 for each byte that belongs to a word.
_IN_WORD = bytes(chr(b) not in BLANKS for b in range(256))
# Words are hashed together as long as they span no more bytes than this.
SPAN = 1 << 16


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of the base and of its inverse modulo 2^64."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, factor, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return tuple(both)


def word_hashes(data: bytes) -> np.ndarray:
    """A polynomial hash of every word, from running sums over the bytes; A-Z count as a-z."""
    raw = np.frombuffer(data.translate(_LOWER), np.uint8)
    inside = np.frombuffer(b"\0" + data.translate(_IN_WORD) + b"\0", bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashed, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + SPAN, "right")))
        part = raw[first:ends[upto - 1]]
        powers, inverse = _powers(max(16, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[:len(part)], out=sums[1:])
        start = starts[at:upto] - first
        hashed[at:upto] = _mix((sums[ends[at:upto] - first] - sums[start]) * inverse[start])
        at = upto
    return hashed


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """The sorted, distinct hashes of a text's n-grams (A-Z lower-cased, words parted by ASCII blanks)."""
    hashed = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(hashed):
        return hashed
    grams = np.zeros(max(1, len(hashed) - size + 1), np.uint64)
    for i in range(min(size, len(hashed))):
        grams = _mix(grams + hashed[i:i + len(grams)])
    grams.sort()
    first = np.ones(len(grams), bool)
    np.not_equal(grams[1:], grams[:-1], out=first[1:])
    return grams[first]


@cache
def size_classes(percent: int) -> np.ndarray:
    """The least size of each class of sets. Linked sets are in one class or in neighbouring ones."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, -(-100 * least[-1] // percent)))
    return np.array(least)


def signatures(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two different sets that link share at least one.

    Sets that link differ in ``most`` n-grams at most, so they agree in all but ``most`` ranges. Ranges without
    an uncommon n-gram are left out. A set with so many of them that no other might be left also has its first
    n-grams as signatures, with common ones last: of these, too, linked sets share one. Signatures of ranges are odd,
    those of n-grams even."""
    late = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams if len(common) else np.zeros(len(grams), bool)
    sums, uncommon = np.zeros(len(grams) + 1, np.uint64), np.zeros(len(grams) + 1, np.int64)
    np.cumsum(_mix(grams), out=sums[1:])
    np.cumsum(~late, out=uncommon[1:])
    least = size_classes(percent)
    own = int(np.searchsorted(least, len(grams), "right")) - 1
    found, first = [], False
    for smaller in range(max(own - 1, 0), own + 1):  # the class of the smaller set of a pair
        most = int(least[smaller + 1] - 1) * (100 - percent) // percent
        if not most:
            continue  # only equal sets link
        ranges = most + most // 16 + 3
        inner = np.searchsorted(grams, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges))
        cuts = np.concatenate([[0], inner, [len(grams)]])
        kept = uncommon[cuts[1:]] > uncommon[cuts[:-1]]
        found.append((sums[cuts[1:]] - sums[cuts[:-1]])[kept] | np.uint64(1))
        first |= int(kept.sum()) <= most
    if first:
        ordered = np.concatenate([grams[~late], grams[late]])
        found.append(ordered[:len(grams) * (100 - percent) // 100 + 1] & ~np.uint64(1))
    return np.unique(np.concatenate(found)) if found else grams[:0]


def common_ngrams(rows: DataFrame, settings: JoinSettings) -> np.ndarray:
    """The n-grams found in several texts of a sample of bounded size, sorted."""
    total = rows.count()
    share = min(1.0, settings.sample / max(total, 1))

    def cut(batches):
        for (texts,) in slices(batches):
            sets = [ngram_set(t, settings.words) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["gram"])

    chosen = rows.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    found = chosen.mapInArrow(cut, "gram long").groupBy("gram").count().filter(F.col("count") >= settings.common).select("gram").toPandas()
    return np.sort(found["gram"].to_numpy(np.int64).view(np.uint64))


def _node(grams: np.ndarray) -> int:
    """One number for all texts with this set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _describe(settings: JoinSettings):
    def describe(batches):
        for keys, texts in slices(batches):
            sets = [ngram_set(t, settings.words) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([_node(s) for s in sets], pa.int64())], ["key", "size", "node"])

    return describe


def _sign(settings: JoinSettings, common: np.ndarray):
    def sign(batches):
        for _, texts in slices(batches):
            sets = [ngram_set(t, settings.words) for t in texts]
            found = [signatures(s, common, settings.percent) for s in sets]
            counts = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array([_node(s) for s in sets], np.int64), counts)),
                pa.array(np.repeat(np.array([len(s) for s in sets], np.int64), counts)),
                pa.array(np.concatenate(found).view(np.int64))], ["node", "size", "signature"])

    return sign


def _of_keys(rows: DataFrame, keys: DataFrame, settings: JoinSettings) -> DataFrame:
    """The rows with one of the (distinct) keys. Texts are shuffled only if the keys are too many to broadcast."""
    small = keys.count() <= settings.broadcast_keys
    return rows.join(F.broadcast(keys) if small else keys, "key", "left_semi")


FRAGMENT_BITS = 2
# Shared n-grams of members and hubs that are held at a time.
MATCHES = 1 << 21


def _fragments(settings: JoinSettings):
    """Each set cut at fixed places of the global order: one row for each fragment."""
    def cut(batches):
        for _, texts in slices(batches):
            rows = []
            for text in texts:
                grams = ngram_set(text, settings.words)
                node = _node(grams)
                bounds = np.searchsorted(grams >> np.uint64(64 - FRAGMENT_BITS), np.arange((1 << FRAGMENT_BITS) + 1, dtype=np.uint64))
                rows += [(node, f, grams[a:b].tobytes()) for f, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.binary()))], ["node", "fragment", "grams"])

    return cut


def _count_overlaps(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial overlaps of members with the hubs they meet in one fragment: one array for each member, with a
    number for each hub."""
    # Rows that repeat a key can bring the same text twice.
    rows = rows.drop_duplicates(["meeting", "node", "place"]).sort_values("meeting", kind="stable")
    meeting, place = rows["meeting"].to_numpy(), rows["place"].to_numpy()
    grams = [np.frombuffer(b, np.uint64) for b in rows["grams"]]
    cuts = [*np.flatnonzero(np.diff(meeting, prepend=meeting[0] - 1)).tolist(), len(rows)]
    overlaps = []
    for start, end in zip(cuts, cuts[1:]):
        sizes = [len(g) for g in grams[start:end]]
        everything = np.concatenate(grams[start:end])
        owner = np.repeat(np.arange(start, end), sizes)
        is_hub = place[owner] >= 0
        hubs = int(place[start:end].max()) + 1
        order = np.argsort(everything[is_hub], kind="stable")
        theirs, hub = everything[is_hub][order], place[owner[is_hub]][order]
        own, member = everything[~is_hub], owner[~is_hub]
        low = np.searchsorted(theirs, own, "left")
        n = np.searchsorted(theirs, own, "right") - low
        found = np.zeros((end - start) * hubs, np.int64)
        before = np.cumsum(n) - n
        steps = [*np.searchsorted(before, np.arange(0, int(n.sum()), MATCHES)).tolist(), len(own)]
        for i, k in zip(steps, steps[1:]):
            own_at = np.repeat(np.arange(i, k), n[i:k])
            at = np.arange(len(own_at)) + np.repeat(low[i:k] - before[i:k] + before[i:i + 1].sum(), n[i:k])
            found += np.bincount((member[own_at] - start) * hubs + hub[at], minlength=len(found))
        overlaps += list(found.astype(np.int32).reshape(-1, hubs)[place[start:end] < 0])
    kept = place < 0
    return pd.DataFrame({"node": rows["node"].to_numpy()[kept], "block": rows["block"].to_numpy()[kept], "overlaps": overlaps})


def _can_link(percent: int) -> str:
    """Whether sets of ``size`` and ``hub_size`` can link when they agree in ``ranges`` ranges and share ``n`` of their
    first n-grams. Without a range, all that they share beyond these n-grams lies in the rest of one of them."""
    rest = f"greatest(size - floor(size * {100 - percent} / 100), hub_size - floor(hub_size * {100 - percent} / 100)) - 1"
    return f"ranges > 0 or {100 + percent} * (n + {rest}) >= {percent} * (size + hub_size)"


def compare(pairs: DataFrame, texts: DataFrame, keys: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links ``a``, ``b`` that connect what the pairs (``node``, ``size``, ``hub``, ``hub_size``) connect, and any others
    found on the way.

    Hubs that are paired with the same smallest text form blocks. A text meets a block once, however many of its hubs
    it is paired with, in groups of bounded size, one for each fragment. ``keys`` names a row of ``texts`` for each node."""
    ends = pairs.select("hub", "node").unionAll(pairs.select(F.col("node").alias("hub"), F.col("hub").alias("node")))
    lowest = ends.groupBy("hub").agg(F.least("hub", F.min("node")).alias("lowest"))
    ranked = pairs.select("hub", "hub_size").distinct().join(lowest, "hub").selectExpr("*", "row_number() over (partition by lowest order by hub) - 1 as rank")
    hubs = ranked.selectExpr("hub", "hub_size", f"xxhash64(lowest, floor(rank / {settings.hubs})) as block", f"cast(rank % {settings.hubs} as int) as place")
    hubs = materialize(hubs, "hubs")
    members = materialize(pairs.join(hubs.select("hub", "block"), "hub").select("node", "size", "block").distinct(), "members")
    return compare_blocks(hubs, members, texts, keys, settings)


def compare_clusters(rows: DataFrame, texts: DataFrame, keys: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links among all texts that buckets connect (``node``, ``size``, ``signature``). In each cluster the texts are
    ordered by size and cut into blocks; a text meets the blocks that hold sizes it can link with, up to its own."""
    edges = rows.selectExpr("node as a", "min(node) over (partition by signature) as b")
    ranked = rows.select("node", "size").distinct().join(connected_components(edges), "node").selectExpr(
        "*", "row_number() over (partition by component order by size, node) - 1 as rank")
    hubs = materialize(ranked.selectExpr("node as hub", "size as hub_size", f"xxhash64(component, floor(rank / {settings.hubs})) as block",
                                         f"cast(rank % {settings.hubs} as int) as place", "component"), "cluster-hubs")
    blocks = hubs.groupBy("component", "block").agg(F.min("hub_size").alias("least"), F.max("hub_size").alias("most"))
    own = hubs.select("component", F.col("hub").alias("node"), F.col("hub_size").alias("size"))
    members = own.join(blocks, "component").filter(f"least <= size and 100 * most >= {settings.percent} * size").select("node", "size", "block")
    return compare_blocks(hubs.drop("component"), materialize(members, "cluster-members"), texts, keys, settings)


def compare_blocks(hubs: DataFrame, members: DataFrame, texts: DataFrame, keys: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links of the members (``node``, ``size``, ``block``) with the hubs of their blocks (``hub``, ``hub_size``, ``block``,
    ``place``). A text that links with several hubs has a link to the first; that one has the links to the others, once
    for all such texts."""
    spread = members.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / settings.members_per_block).alias("parts"))
    left = members.join(spread, "block").selectExpr("node", "block", "-1 as place", "xxhash64(block, pmod(xxhash64(node), parts)) as meeting")
    right = hubs.join(spread, "block").selectExpr("hub as node", "block", "place", "explode(sequence(0L, parts - 1)) as part")
    meetings = materialize(left.unionAll(right.selectExpr("node", "block", "place", "xxhash64(block, part) as meeting")), "meetings")
    size = meetings.count()
    tasks = -(-size // settings.rows_per_task) or 1
    wanted = keys.join(meetings.select("node").distinct(), "node", "left_semi").select("key").distinct()
    fragments = _of_keys(texts, wanted, settings).mapInArrow(_fragments(settings), "node long, fragment int, grams binary")
    rows = fragments.join(F.broadcast(meetings) if size <= settings.broadcast_keys else meetings, "node")
    partial = rows.groupBy("fragment", F.pmod("meeting", F.lit(tasks)).alias("task")).applyInPandas(_count_overlaps, "node long, block long, overlaps array<int>")
    parts = partial.groupBy("node", "block").agg(F.collect_list("overlaps").alias("parts"))  # one for each fragment
    total = parts.select("node", "block", F.reduce(F.slice("parts", 2, 1 << FRAGMENT_BITS), F.col("parts")[0], lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("overlaps"))
    listed = hubs.groupBy("block").agg(F.collect_list(F.struct("place", "hub", "hub_size")).alias("hubs"))  # at most settings.hubs
    shared = lambda hub: F.get("overlaps", hub["place"])
    linked = F.filter("hubs", lambda hub: (hub["hub"] != F.col("node")) & (100 * shared(hub) >= settings.percent * (F.col("size") + hub["hub_size"] - shared(hub))))
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    # The hubs that a text links with, as bits of a few numbers.

    def mask(i: int):
        return F.reduce("linked", F.lit(0).cast("long"), lambda bits, hub: F.when(F.floor(hub["place"] / 64) == i, bits.bitwiseOR(bit(hub["place"]))).otherwise(bits))

    masks = [mask(i) for i in range(-(-settings.hubs // 64))]
    found = total.join(members, ["node", "block"]).join(listed, "block").select("node", "block", linked.alias("linked")).filter(F.size("linked") > 0)
    found = materialize(found.select("node", "block", F.array_min("linked")["hub"].alias("first"), *[m.alias(f"mask{i}") for i, m in enumerate(masks)]), "found")
    together = found.groupBy("block", "first").agg(F.array(*[F.bit_or(f"mask{i}") for i in range(len(masks))]).alias("masks"))
    others = F.filter("hubs", lambda hub: F.get("masks", F.floor(hub["place"] / 64).cast("int")).bitwiseAND(bit(hub["place"])) != 0)
    between = together.join(listed, "block").select(F.col("first").alias("a"), F.explode(others["hub"]).alias("b"))
    return found.select(F.col("node").alias("a"), F.col("first").alias("b")).unionAll(between.filter("a != b"))


def link_texts(docs: DataFrame, settings: JoinSettings = JoinSettings(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sets = materialize(rows.mapInArrow(_describe(settings), "key long, size long, node long"), "sets")
    filled = sets.filter("size > 0 and key is not null")
    # One text stands for all with an equal set; finding it combines before the shuffle.
    first = materialize(filled.groupBy("node").agg(F.min("key").alias("key")), "first")
    texts = _of_keys(rows, first.select("key").distinct(), settings)
    signed = texts.mapInArrow(_sign(settings, common_ngrams(rows, settings)), "node long, size long, signature long")
    buckets = materialize(signed.selectExpr("*", "min(struct(node, size)) over (partition by signature) as hub", "max(node) over (partition by signature) as last")
                          .filter("hub.node != last").drop("last"), "buckets")

    near = buckets.filter("node != hub.node").groupBy("node", "size", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size")).agg(F.count(F.lit(1)).alias("n"))
    near = near.filter(f"100 * least(size, hub_size) >= {settings.percent} * greatest(size, hub_size)")
    nearest = near.groupBy("node", "size").agg(F.max_by(F.struct("hub", "hub_size"), F.struct("n", "hub")).alias("best")).select("node", "size", "best.*")
    links = materialize(compare(materialize(nearest, "nearest"), texts, first, settings), "links")
    groups = connected_components(links).withColumnRenamed("component", "group")
    grouped = buckets.drop("hub").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    apart = materialize(grouped.selectExpr("*", "min(group) over (partition by signature) as low", "max(group) over (partition by signature) as high",
                                           "count(1) over (partition by signature) as texts")
                        .filter("low != high").drop("low", "high"), "apart")
    small = apart.filter(F.col("texts") <= settings.paired)
    others = small.select("signature", *[F.col(c).alias(f"hub_{c}") for c in ("node", "size", "group")])
    met = small.join(others, "signature").filter(f"node > hub_node and group != hub_group and 100 * least(size, hub_size) >= {settings.percent} * greatest(size, hub_size)")
    in_range = F.col("signature").bitwiseAND(F.lit(1)) == 1
    open_pairs = met.groupBy("node", "size", F.col("hub_node").alias("hub"), "hub_size").agg(
        F.count_if(in_range).alias("ranges"), F.count_if(~in_range).alias("n")).filter(_can_link(settings.percent)).drop("ranges", "n")
    links = links.unionAll(compare(materialize(open_pairs, "pairs"), texts, first, settings)).unionAll(
        compare_clusters(apart.filter(F.col("texts") > settings.paired), texts, first, settings))

    # Back from sets to keys: every key joins the one that stands for its set.
    named = links.join(first.select(F.col("node").alias("a"), F.col("key").alias("left")), "a").join(first.select(F.col("node").alias("b"), F.col("key").alias("right")), "b")
    copies = filled.join(first.select("node", F.col("key").alias("first")), "node").filter("key != first")
    found = connected_components(named.select(F.col("left").alias("a"), F.col("right").alias("b")).unionAll(copies.select(F.col("key").alias("a"), F.col("first").alias("b"))))
    return sets.join(found, F.col("key") == found["node"], "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def keep_one_of_each(docs: DataFrame, settings: JoinSettings = JoinSettings(words=5, percent=80), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of linked texts: that with the smallest key. Of rows that repeat
    this key, one stays. Rows without a key are kept."""
    linked = link_texts(docs, settings, key, text)
    dropped = linked.filter(f"`{key}` != component_id").select(F.col(key).alias("_dropped")).distinct()
    kept = docs.join(dropped, docs[key].cast("long") == dropped["_dropped"], "left_anti")
    repeated = linked.filter(f"`{key}` is not null").groupBy(key).count().filter("count > 1").select(F.col(key).alias("_repeated"))
    if repeated.isEmpty():
        return kept
    again = kept[key].cast("long") == repeated["_repeated"]
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates([key]))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicate documents of the corpus."""
    return link_texts(corpus_table(spark, root, "documents"))
