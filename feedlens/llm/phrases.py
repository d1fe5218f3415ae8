"""Find the phrases of each language whose words stand together far more often than chance would have it.

Texts are cut by their own content (prefix-free parsing): a word whose last bytes hash to a trigger ends a chunk,
and the chunk also holds the next few words, as far as a phrase that starts before its end can reach. Passages
that recur, in one text or in many, give the same chunks wherever they stand. So the corpus becomes a dictionary
of distinct chunks with their frequencies, and all counting reads each chunk once:

1. Words, then neighbouring pairs of frequent words, then longer phrases of frequent pairs are counted by their
   hash. Those that are frequent enough set bits in a filter of fixed size, so that few others get further.
2. The phrases that pass are counted exactly, weighted by the frequency of their chunk. A phrase in the overlap
   of two chunks belongs to the one in which it starts before the end.
3. Each phrase is cut in two in every place and scored by how often its parts occur: the lowest score counts.

A phrase that always stands inside a longer one is left out.

Defined results: NULL or empty text has no words; a NULL language is 'und'; repeated rows count again; a language
without frequent phrases has no rows, and an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.jaccard_join import word_hashes
from feedlens.llm.shared_files import slices
from feedlens.llm.tables import UPPER, corpus_table
from feedlens.sources.sinks import materialize

# Phrases do not run over these characters, nor over line ends.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_TEXT_BYTES = bytes.maketrans((UPPER + PIECE_ENDS + "\t").encode(), (UPPER.lower() + "\n" * len(PIECE_ENDS) + " ").encode())
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


@dataclass(frozen=True)
class PhraseSettings:
    max_words: int = 5
    min_count: int = 100
    top: int = 2000
    # One word in so many ends a chunk, on average.
    chunk_words: int = 32
    # The filter has 2^filter_bits bits. A fuller one lets more rare phrases through to the exact count.
    filter_bits: int = 26
    # Bytes of chunks, hashes, or phrases that a task holds before it hands them on.
    held_bytes: int = 32 << 20
    held_hashes: int = 4 << 20
    held_phrases: int = 300_000
    # Phrases are added up in so many parts for each language.
    phrase_ranges: int = 1024


class Words:
    """Where the words of a text or of joined chunks stand: ``starts``, ``ends``, and the ``piece`` of each."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(raw) + 2, bool)
        np.logical_and(raw != 32, raw != 10, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(raw == 10), self.starts)

    def __len__(self):
        return len(self.starts)


def parse(text: bytes, settings: PhraseSettings) -> list[tuple[bytes, int]]:
    """The chunks of a text, each with the number of words at its end that belong to the next chunk."""
    words = Words(text.translate(_TEXT_BYTES))
    if not len(words):
        return []
    last_bytes = np.ndarray(len(words.data) + 1, "<u8", b"\n" * 8 + words.data, strides=(1,))[words.ends]
    ends = np.flatnonzero((last_bytes * _ODD[0] >> np.uint64(40)) % np.uint64(settings.chunk_words) == 0)
    if not len(ends) or ends[-1] != len(words) - 1:
        ends = np.append(ends, len(words) - 1)
    piece_end = np.searchsorted(words.piece, words.piece[ends], "right") - 1
    upto = np.minimum(ends + settings.max_words - 1, piece_end)
    first = words.starts[np.append(0, ends[:-1] + 1)]
    return [(words.data[a:b], n) for a, b, n in zip(first.tolist(), words.ends[upto].tolist(), (upto - ends).tolist())]


def chunk_dictionary(docs: DataFrame, settings: PhraseSettings) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``chunk``, ``later`` (words at its end that belong to the next
    one) and the frequency ``n``."""
    def rows(found):
        for lang, chunks in found.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(chunks), pa.string()), pa.array([c for c, _ in chunks], pa.binary()),
                pa.array([n for _, n in chunks], pa.int32()), pa.array(list(chunks.values()), pa.int64())], ["lang", "chunk", "later", "n"])

    def cut(batches):
        found, held = defaultdict(Counter), 0
        for langs, texts in slices(batches):
            for lang, text in zip(langs, texts):
                found[lang].update(parse(text, settings))
                held += len(text)
            if held > settings.held_bytes:
                yield from rows(found)
                found, held = defaultdict(Counter), 0
        yield from rows(found)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parsed = texts.mapInArrow(cut, "lang string, chunk binary, later int, n long")
    return materialize(parsed.groupBy("lang", "chunk", "later").agg(F.sum("n").alias("n")), "chunks")


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _ODD[1]


class Chunks(Words):
    """The words of some chunks of one language, with their hashes, and what each of them counts for."""

    def __init__(self, lang: str, chunks: list, later: list, n: list):
        super().__init__(b"\n".join(chunks))
        bounds = np.cumsum([0, *(len(c) + 1 for c in chunks)])
        first = np.searchsorted(self.starts, bounds)
        self.weight = np.repeat(np.array(n, np.int64), np.diff(first))
        for i in np.flatnonzero(later):
            self.weight[first[i + 1] - later[i]:first[i + 1]] = 0
        self.hashes = _mix(word_hashes(self.data) ^ word_hashes(b"lang-" + lang.encode())[0])
        # Whether the next word is in the same piece.
        self.joined = np.append(self.piece[1:] == self.piece[:-1], False)

    def phrases(self, max_words: int, words=None, pairs=None):
        """For each length, where its phrases start, and their hashes. With the filters, only phrases of frequent
        words and pairs."""
        at, hashes, goes_on = np.flatnonzero(self.weight > 0), self.hashes, self.joined
        if words:
            passed = words(hashes)
            at, goes_on = at[passed[at]], goes_on & passed & np.append(passed[1:], False)
        yield 1, at, hashes[at]
        for length in range(2, max_words + 1):
            if not len(at):
                break
            hashes = _mix(hashes[:-1] * _ODD[0] + self.hashes[length - 1:])
            if length == 2 and pairs:
                goes_on[:-1] &= pairs(hashes)
            at = at[goes_on[at + length - 2]]
            yield length, at, hashes[at]

    @staticmethod
    def of(batches):
        """The chunks of Arrow batches, by language."""
        for batch in batches:
            lists = [c.to_pylist() for c in batch.columns]
            rows = defaultdict(list)
            for lang, *row in zip(*lists):
                rows[lang].append(row)
            for lang, found in rows.items():
                yield lang, Chunks(lang, *zip(*found))


class FrequentFilter:
    """A bit for each hash value; unset ones are surely rare."""

    # Hashes are counted by their first 32 bits, in this many ranges.
    RANGE_BITS = 12

    def __init__(self, bits: np.ndarray, size: int):
        self.bits, self.size = bits, size

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(64 - self.size)).astype(np.int64)
        return (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def frequent(dictionary: DataFrame, hashes_of, settings: PhraseSettings) -> FrequentFilter:
    """A filter for the hashes that occur at least ``min_count`` times. ``hashes_of`` gives those of some chunks
    with their weights. Tasks send sorted counts for each range of hashes, of which the sums are bounded by the
    range's length."""
    ranges, size = FrequentFilter.RANGE_BITS, settings.filter_bits

    def combined(parts):
        slots, weights = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(slots, kind="stable")
        slots, weights = slots[order], weights[order]
        first = np.flatnonzero(np.diff(slots, prepend=~slots[:1]))
        return slots[first], np.minimum(np.add.reduceat(weights, first), settings.min_count).astype(np.uint32)

    def packed(parts):
        if parts:
            slots, counts = combined(parts)
            cuts = np.searchsorted(slots >> np.uint32(32 - ranges), np.arange((1 << ranges) + 1))
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int32()), pa.array([slots[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary()),
                pa.array([counts[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary())], ["range", "slots", "counts"])

    def count(batches):
        parts, held = [], 0
        for _, chunks in Chunks.of(batches):
            hashes, weights = hashes_of(chunks)
            if len(hashes):
                parts.append(((hashes >> np.uint64(32)).astype(np.uint32), weights))
                held += len(hashes)
            if held > settings.held_hashes:
                yield from packed(parts)
                parts, held = [], 0
        yield from packed(parts)

    def bitmap(number, parts):
        slots, counts = combined(parts)
        at = (slots[counts >= settings.min_count] >> np.uint32(32 - size)) & np.uint32((1 << (size - ranges)) - 1)
        if len(at):
            bits = np.zeros(1 << (size - ranges), bool)
            bits[at] = True
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["range", "bits"])

    def add(batches):
        number, parts, held = None, [], 0
        for batch in batches:
            for r, slots, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if r != number and parts:
                    yield from bitmap(number, parts)
                    parts, held = [], 0
                number, held = r, held + len(counts)
                parts.append((np.frombuffer(slots, np.uint32), np.frombuffer(counts, np.uint32)))
                if held > settings.held_bytes:
                    parts, held = [combined(parts)], 0
        if parts:
            yield from bitmap(number, parts)

    counted = dictionary.mapInArrow(count, "range int, slots binary, counts binary")
    found = counted.repartition("range").sortWithinPartitions("range").mapInArrow(add, "range int, bits binary").collect()
    bits = np.zeros((1 << ranges, 1 << (size - ranges - 3)), np.uint8)
    for r in found:
        bits[r.range] = np.frombuffer(r.bits, np.uint8)
    return FrequentFilter(bits.reshape(-1), size)


def frequent_phrases(docs: DataFrame, settings: PhraseSettings) -> DataFrame:
    """``lang``, ``phrase`` (its words joined by blanks) and the count ``f`` of every frequent word and phrase; the
    empty phrase has the number of all words of the language."""
    dictionary = chunk_dictionary(docs, settings)

    def hashed(lengths, *filters):
        def hashes_of(chunks):
            found = [(hashes, chunks.weight[at]) for length, at, hashes in chunks.phrases(lengths[-1], *filters) if length in lengths]
            return [np.concatenate(f) for f in zip(*found)] if found else ([], [])

        return frequent(dictionary, hashes_of, settings)

    words = hashed([1])
    pairs = hashed([2], words)
    longer = hashed(range(3, settings.max_words + 1), words, pairs)

    def packed(counts):
        for lang, found in counts.items():
            ranges = defaultdict(Counter)
            for phrase, n in found.items():
                phrase = b" ".join(filter(None, phrase.split(b" ")))
                ranges[zlib.crc32(phrase) % settings.phrase_ranges][phrase] += n
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(ranges), pa.string()), pa.array(list(ranges), pa.int32()),
                pa.array([b"\n".join(r) for r in ranges.values()], pa.binary()),
                pa.array([np.array(list(r.values()), np.int64).tobytes() for r in ranges.values()], pa.binary())], ["lang", "range", "phrases", "counts"])

    def count(batches):
        counts = defaultdict(Counter)
        for lang, chunks in Chunks.of(batches):
            found, data = counts[lang], chunks.data
            found[b""] += int(chunks.weight.sum())
            for length, at, hashes in chunks.phrases(settings.max_words, words, pairs):
                shown = longer(hashes) if length > 2 else np.ones(len(at), bool)
                at, hashes = at[shown], hashes[shown]
                if len(at):
                    order = np.argsort(hashes, kind="stable")
                    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
                    sums, shown = np.add.reduceat(chunks.weight[at[order]], first), at[order[first]]
                    for a, b, n in zip(chunks.starts[shown].tolist(), chunks.ends[shown + length - 1].tolist(), sums.tolist()):
                        found[data[a:b]] += n
            if sum(map(len, counts.values())) > settings.held_phrases:
                yield from packed(counts)
                counts = defaultdict(Counter)
        yield from packed(counts)

    def summed(lang, totals):
        kept = {phrase: n for phrase, n in totals.items() if n >= settings.min_count}
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(kept), pa.string()), pa.array(list(kept), pa.binary()).cast(pa.string()),
            pa.array(list(kept.values()), pa.int64())], ["lang", "phrase", "f"])

    def add(batches):
        key, totals = (None, None), Counter()
        for batch in batches:
            for lang, number, phrases, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if (lang, number) != key:
                    yield from summed(key[0], totals)
                    key, totals = (lang, number), Counter()
                for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
                    totals[phrase] += n
        yield from summed(key[0], totals)

    counted = dictionary.mapInArrow(count, "lang string, range int, phrases binary, counts binary")
    return counted.repartition("lang", "range").sortWithinPartitions("lang", "range").mapInArrow(add, "lang string, phrase string, f long")


def mine_phrases(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """Each language's best phrases: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its
    parts at the lowest-scoring cut, the language's number of words ``n``, and ``score``, the floor of
    1000 * a * n / (l * r)."""
    found = materialize(frequent_phrases(docs, settings), "phrases")
    split = found.filter("phrase != ''").withColumn("words", F.split("phrase", " "))
    phrases = split.filter(F.size("words") > 1)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    # A phrase inside a longer one with the same count is also inside one that is longer by a single word.
    longer = phrases.filter(F.size("words") > 2).select("lang", "f", F.explode(F.array(
        joined(F.lit(1), F.size("words") - 1), joined(F.lit(2), F.size("words") - 1))).alias("phrase"))
    kept = phrases.join(longer, ["lang", "phrase", "f"], "left_anti")
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    parts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(
        found.filter("phrase = ''").select("lang", F.col("f").alias("n")), "lang")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", 1000 * exact("a") * F.col("n").cast("decimal(15,0)"), exact("l") * exact("r"))
    lowest = parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= settings.top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return mine_phrases(corpus_table(spark, root, "documents"))
