"""Score texts with a Katz back-off bigram model trained on the corpus itself.

A seen bigram ``u v`` has probability ``d(r) * r / (c(u) + 1)``, where ``r`` is its count and ``d`` the
Good-Turing discount. Anything else backs off to ``alpha(u) * p(v)``; ``alpha`` is exactly what makes the
probabilities after ``u`` add up to one. Every word of the training texts has its own entry; words that
were not seen there have the probability ``1 / (tokens + 1)``.

How it runs on a large corpus: word counts come first. Those of the most frequent words (a table of bounded
size) reach every task; those of all others stay in the partitioned table and are joined where needed.
Which words are in the small table changes the work, not the scores. Bigrams are then dealt to groups by
their first word, packed as arrays, with the documents that hold them. So each group is at once a partition
of the model's table and the place where its bigrams are scored, and mostly sums per document leave it.
Bigrams of two very frequent words are few but everywhere: they are counted in one small matrix and scored
where the text is read. A very frequent first word is spread over all groups by the second word.

Defined results: NULL and empty texts are the end token alone; repeated rows score alike; rows without a
key, or that share one, are summed under it by the bigram part, so keys should be unique; with nothing to
train on, every token has the probability of an unseen one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shared_files import slices
from feedlens.llm.tables import UPPER, corpus_table, remainder
from feedlens.sources.sinks import materialize

_LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
# Hashes of words are negative as signed numbers; so they differ from the numbers of listed words.
SIGN = np.uint64(1 << 63)
# The end token's hash is that of a text no word can be.
END = xxhash.xxh64_intdigest(b"\n")
# Good-Turing discounts apply up to this count.
DISCOUNTED = 5


@dataclass(frozen=True)
class KatzSettings:
    # Most words whose counts reach every task; the counts of all others are joined.
    vocabulary: int = 1_000_000
    # Words whose mutual bigrams are counted in a matrix.
    frequent: int = 512
    bigrams_per_group: int = 1_000_000
    # Texts whose partial sums meet in one group.
    texts_per_group: int = 10_000


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words (A-Z lower-cased, parted by ASCII blanks), then of the end token."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return (np.append(hashed, np.uint64(END)) | SIGN).view(np.int64)


def discounts(n: list[int]) -> np.ndarray:
    """Katz's discounts for counts 1 to DISCOUNTED, from the numbers ``n[r - 1]`` of bigrams with count r;
    where those numbers are too irregular, half a count is taken off."""
    out = np.array([(r - 0.5) / r for r in range(1, DISCOUNTED + 1)])
    common = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0] if n[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if n[r - 1] and common < 1:
            d = ((r + 1) * n[r] / (r * n[r - 1]) - common) / (1 - common)
            if 0 < d < 1:
                out[r - 1] = d
    return out


class Vocabulary:
    """The listed words, numbered from 0 to size-1; ``size`` is the start of a text. Any other word keeps its hash."""

    def __init__(self, hashed: np.ndarray, counts: np.ndarray, uses: np.ndarray, tokens: int, types: int, texts: int, frequent: int):
        order = np.argsort(hashed)
        # Hashes are negative, so the 0 behind them ends every search.
        self.hashed, self.size = np.append(hashed[order], 0).astype(np.int64), len(hashed)
        self.counts = np.append(counts[order], texts).astype(np.int64)
        self.tokens, self.types = tokens, types
        self.top = np.argsort(-uses[order], kind="stable")[:frequent]
        self.rank = np.full(self.size + 1, -1, np.int32)
        self.rank[self.top] = np.arange(len(self.top))
        self.frequent = len(self.top)

    def _leading(self, hashed: np.ndarray) -> np.ndarray:
        """The leading bits below the sign: one or two times as many values as there are listed words."""
        return ((hashed.view(np.uint64) << np.uint64(1)) >> np.uint64(64 - max(1, self.size.bit_length()))).view(np.int64)

    @cached_property
    def starts(self) -> np.ndarray:
        """For each value of the leading bits, how many listed hashes have a smaller one. Made by the task that needs it."""
        ends = np.bincount(self._leading(self.hashed[:-1]), minlength=1 << max(1, self.size.bit_length()))
        np.cumsum(ends, out=ends)
        return np.append(np.int32(0), ends[:-1].astype(np.int32))

    def numbers(self, hashed: np.ndarray) -> np.ndarray:
        at = self.starts[self._leading(hashed)]
        behind = np.flatnonzero(self.hashed[at] < hashed)
        while len(behind):  # few hashes share their leading bits
            at[behind] += 1
            behind = behind[self.hashed[at[behind]] < hashed[behind]]
        return np.where(self.hashed[at] == hashed, at, hashed)

    def p(self, numbers: np.ndarray) -> np.ndarray:
        """Unigram probabilities of listed words; 1 for all others, whose counts are joined later."""
        return np.where(numbers >= 0, np.maximum(self.counts[np.maximum(numbers, 0)], 1) / (self.tokens + 1), 1.0)

    def ranks(self, numbers: np.ndarray) -> np.ndarray:
        """Places among the very frequent words; -1 for all others."""
        return np.where(numbers >= 0, self.rank[np.maximum(numbers, 0)], -1).astype(np.int64)

    def spread(self, numbers: np.ndarray) -> np.ndarray:
        """Whether the bigrams of these first words are in many groups."""
        return (self.ranks(numbers) >= 0) | (numbers == self.size)


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


# A word, how often it is in training texts, and how often in all.
WORDS = "word long, n long, uses long"


def _count_words(batches):
    held, size = {True: [], False: []}, 0

    def flush():
        for train, hashed in held.items():
            if hashed:
                words, uses = np.unique(np.concatenate(hashed), return_counts=True)
                yield _batch([words, uses * train, uses], WORDS)
                hashed.clear()

    for texts, trained in slices(batches):
        for text, train in zip(texts, trained):
            held[train].append(token_hashes(text))
            size += len(held[train][-1])
        if size > 4_000_000:
            yield from flush()
            size = 0
    yield from flush()


def learn_vocabulary(words: DataFrame, texts: int, settings: KatzSettings) -> Vocabulary:
    """List the most used of ``words``, which holds every word with its counts."""
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    level = F.floor(4 * F.log2("uses"))
    least, held = None, 0
    for at, count in sorted(map(tuple, words.groupBy(level).count().collect()), reverse=True):  # a few hundred levels at most
        held += count
        if held > settings.vocabulary:
            break
        least = at
    chosen = words.filter(level >= least if least is not None else F.lit(False)).toArrow()
    return Vocabulary(*[chosen[c].to_numpy() for c in ("word", "n", "uses")], tokens, types, texts, settings.frequent)


# kind 0: a bigram of two frequent words (a: its cell) with its training count; kind 1: words that are not
# listed (b) of a text (a); kind 2: a text (a) with its tokens n, the listed ones seen in training b and their base sum.
FIRST = "kind int, a long, b long, n long, base double"


def _first_reading(vocabulary: Vocabulary):
    def read(batches):
        pairs = np.zeros(vocabulary.frequent ** 2, np.int64)
        for keys, texts, trained in slices(batches):
            rows, rare = [], []
            for text, train in zip(texts, trained):
                hashed = token_hashes(text)
                numbers = vocabulary.numbers(hashed)
                counts = vocabulary.counts[numbers[numbers >= 0]]
                rows.append(((counts > 0).sum(), len(hashed), np.log10(counts + 1.0).sum()))
                rare.append(np.unique(numbers[numbers < 0], return_counts=True))
                if train:
                    rank = vocabulary.ranks(numbers)
                    both = (rank[:-1] >= 0) & (rank[1:] >= 0)
                    np.add.at(pairs, (rank[:-1] * vocabulary.frequent + rank[1:])[both], 1)
            if rows:
                keys, (known, tokens, base) = pa.array(keys, pa.int64()), zip(*rows)
                yield _batch([np.full(len(rows), 2, np.int32), keys, np.array(known, np.int64), np.array(tokens, np.int64), np.array(base, float)], FIRST)
                words, n = map(np.concatenate, zip(*rare))
                of = np.repeat(np.arange(len(rare)), [len(w) for w, _ in rare])
                yield _batch([np.ones(len(of), np.int32), keys.take(pa.array(of)), words, n.astype(np.int64), np.zeros(len(of))], FIRST)
        cells = np.flatnonzero(pairs)
        none = np.zeros(len(cells), np.int64)
        yield _batch([none.astype(np.int32), cells, none, pairs[cells], none.astype(np.float64)], FIRST)

    return read


# A group of bigrams, or the sums of documents: arrays of equal length, as bytes.
PACKED = "place long, data binary"
BIGRAM = np.dtype([("u", "<i8"), ("v", "<i8"), ("train", "u1"), ("doc", "<i8")])
SUMS = np.dtype([("doc", "<i8"), ("log", "<f8"), *[(f"r{r}", "<u4") for r in range(1, DISCOUNTED + 1)]])
BACKED = np.dtype([("doc", "<i8"), ("u", "<i8")])
# A word that is not listed, and what needs its count or back-off weight: a first word or a document.
ASKED = np.dtype([("word", "<i8"), ("by", "<i8")])
CONTEXT = np.dtype([("u", "<i8"), ("p", "<f8"), ("more", "<f8"), *[(f"r{r}", "<u4") for r in range(1, DISCOUNTED + 1)]])


def _to_bytes(values: np.ndarray) -> bytes:
    """First bytes of all records, then all second ones and so on: most are zeros, which compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: np.dtype) -> np.ndarray:
    size = len(data) // kind.itemsize
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(kind.itemsize, size).T.tobytes(), kind)


def _split(place: np.ndarray, values: np.ndarray):
    """The values of each place, which are few."""
    # Numbers of 16 bits are sorted in far less time.
    order = np.argsort(place.astype(np.uint16) if place.max(initial=0) < 1 << 16 else place, kind="stable")
    place, values = place[order], values[order]
    cuts = np.flatnonzero(np.diff(place, prepend=-1))
    return place[cuts].tolist(), [_to_bytes(values[a:b]) for a, b in zip(cuts, [*cuts[1:], len(values)])]


def _spread(values: np.ndarray, groups: int) -> np.ndarray:
    mixed = (values.astype(np.int64).view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(groups)).astype(np.int64)


def _seen(counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """log10 of a seen bigram's probability, but for its discount."""
    return np.log10(counts) - np.log10(contexts + 1.0)


def _sums(docs: np.ndarray, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logs summed per document, with how many of its bigrams have each discounted count."""
    keys, at = np.unique(docs, return_inverse=True)
    out = np.zeros(len(keys), SUMS)
    out["doc"], out["log"] = keys, np.bincount(at, logs, len(keys))
    for r in range(1, DISCOUNTED + 1):
        out[f"r{r}"] = np.bincount(at[counts == r], minlength=len(keys))
    return out


def _deal_bigrams(vocabulary: Vocabulary, pairs: np.ndarray, groups: int):
    """Bigrams for the groups (place >= 0), and sums of those scored here (place < 0)."""
    def deal(batches):
        held, size = [], 0
        for keys, texts, trained in slices(batches):
            for key, text, train in zip(keys, texts, trained):
                numbers = vocabulary.numbers(token_hashes(text))
                rows = np.zeros(len(numbers), BIGRAM)
                rows["u"][0], rows["u"][1:], rows["v"] = vocabulary.size, numbers[:-1], numbers
                rows["train"], rows["doc"] = train, key or 0
                held.append(rows)
                size += len(rows)
            if size > 500_000:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)

    def flush(held):
        rows = np.concatenate(held)
        u, v = vocabulary.ranks(rows["u"]), vocabulary.ranks(rows["v"])
        both = (u >= 0) & (v >= 0)
        count = np.where(both, pairs[u * vocabulary.frequent + v], 0) if vocabulary.frequent else np.zeros(len(rows), np.int64)
        here = count > 0
        scored = _sums(rows["doc"][here], _seen(count[here], vocabulary.counts[rows["u"][here]]), count[here])
        rows, both = rows[~here], both[~here]
        # Frequent pairs that are left have no training count, so they need not meet.
        place = rows["u"] + np.where(vocabulary.spread(rows["u"]), rows["v"] * 0x2545F4914F6CDD1D, 0) + np.where(both, rows["doc"] * 0x369DEA0F31A53F85, 0)
        places, data = _split(_spread(place, groups), rows)
        return _batch([pa.array([*places, -1], pa.int64()), pa.array([*data, _to_bytes(scored)], pa.binary())], PACKED)

    return deal


COUNTED = "kind int, place long, data binary"
CONTEXTS = "u long, p double, mass double, count double"


def _count_bigrams(vocabulary: Vocabulary, document_places: int):
    """Count a group's bigrams and score them. Kinds: 0 sums of documents, 1 backed-off bigrams, 2 what each
    first word needs for its back-off weight, 3 how many bigrams have count 1 to DISCOUNTED + 1. Of words that
    are not listed: 4 second words by the first word whose weight needs them, 5 backed-off second words by
    document, 6 first words by the document that backs off after them."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([_from_bytes(b, BIGRAM) for b in group["data"]])
        rows = rows[np.lexsort((rows["v"], rows["u"]))]
        first = np.diff(rows["u"], prepend=rows["u"][0] ^ 1) != 0
        new = first | (np.diff(rows["v"], prepend=0) != 0)
        at, of = np.cumsum(new) - 1, np.cumsum(first[new]) - 1  # each row's bigram, each bigram's first word
        u, v = rows["u"][new], rows["v"][new]
        r = np.bincount(at, rows["train"]).astype(np.int64)
        # All training bigrams of a first word that is not listed are here, so they are its count.
        contexts = np.where(u >= 0, vocabulary.counts[np.maximum(u, 0)], np.bincount(of, r).astype(np.int64)[of])
        p = vocabulary.p(v)
        sums = _sums(rows["doc"], np.where(r > 0, _seen(np.maximum(r, 1), contexts), np.log10(p))[at], r[at])
        weighed = (r > 0) & (vocabulary.spread(u) | (np.bincount(of, r == 0) > 0)[of])
        backed = r[at] == 0
        known = backed & (rows["u"] >= 0)
        out = []
        for kind, docs, values in (
                (0, sums["doc"], sums), (1, rows["doc"][known], _records(BACKED, rows["doc"][known], rows["u"][known]))):
            out += [(kind, *x) for x in zip(*_split(_spread(docs, document_places), values))] if len(values) else []
        rare_v, rare_u = backed & (rows["v"] < 0), backed & (rows["u"] < 0) & (contexts[at] > 0)
        for kind, values in (
                (2, _contexts(u[weighed], np.where(v >= 0, p, 0.0)[weighed], r[weighed])),
                (3, np.bincount(r[r <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].astype("<i8")),
                (4, _records(ASKED, v[weighed & (v < 0)], u[weighed & (v < 0)])),
                (5, _records(ASKED, rows["v"][rare_v], rows["doc"][rare_v])),
                (6, _records(ASKED, rows["u"][rare_u], rows["doc"][rare_u]))):
            out += [(kind, 0, _to_bytes(values))] if len(values) else []
        return pd.DataFrame(out, columns=["kind", "place", "data"])

    return count


def _records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(columns[0]), kind)
    for name, column in zip(kind.names, columns):
        out[name] = column
    return out


def _asked(batches):
    for (data,) in slices(batches, 1):
        for block in data:
            asked = _from_bytes(block, ASKED)
            yield _batch([np.ascontiguousarray(asked["word"]), np.ascontiguousarray(asked["by"])], "asked long, by long")


def _contexts(u: np.ndarray, p: np.ndarray, r: np.ndarray) -> np.ndarray:
    keys, at = np.unique(u, return_inverse=True)
    out = np.zeros(len(keys), CONTEXT)
    out["u"], out["p"] = keys, np.bincount(at, p, len(keys))
    out["more"] = np.bincount(at, np.where(r > DISCOUNTED, r, 0), len(keys))
    for n in range(1, DISCOUNTED + 1):
        out[f"r{n}"] = np.bincount(at[r == n], minlength=len(keys))
    return out


def _add_documents(alpha: np.ndarray, log_discounts: np.ndarray):
    def add(group: pd.DataFrame) -> pd.DataFrame:
        docs, logs = [], []
        for kind, data in zip(group["kind"], group["data"]):
            if kind == 0:
                sums = _from_bytes(data, SUMS)
                docs.append(sums["doc"])
                logs.append(sums["log"] + sum(sums[f"r{r + 1}"] * d for r, d in enumerate(log_discounts)))
            else:
                backed = _from_bytes(data, BACKED)
                docs.append(backed["doc"])
                logs.append(alpha[backed["u"]])
        keys, at = np.unique(np.concatenate(docs), return_inverse=True)
        return pd.DataFrame({"key": keys, "score": np.bincount(at, np.concatenate(logs), len(keys))})

    return add


def score_texts(docs: DataFrame, training, settings: KatzSettings = KatzSettings(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram model) and ``score`` (this model), both log10 probabilities.
    ``training`` is a condition on ``docs`` that says which rows to learn from."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    words = materialize(rows.select("text", "train").mapInArrow(_count_words, WORDS).groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "words")
    vocabulary = learn_vocabulary(words, rows.filter("train").count(), settings)
    first = materialize(rows.mapInArrow(_first_reading(vocabulary), FIRST), "first-reading")

    pairs = np.zeros(max(1, vocabulary.frequent ** 2), np.int64)
    cells = first.filter("kind = 0").groupBy("a").agg(F.sum("n")).toPandas().to_numpy()
    pairs[cells[:, 0].astype(np.int64)] = cells[:, 1]
    total, texts = first.filter("kind = 2").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(1, -(-total // settings.bigrams_per_group))
    places = max(1, -(-texts // settings.texts_per_group))
    dealt = rows.mapInArrow(_deal_bigrams(vocabulary, pairs, groups), PACKED)
    here = F.col("place") < 0
    # Sums made while reading go through as they are, dealt evenly.
    counted = materialize(
        dealt.withColumn("place", F.when(here, -1 - F.pmod(F.xxhash64("data"), F.lit(groups))).otherwise(F.col("place")))
        .groupBy("place").applyInPandas(_route(_count_bigrams(vocabulary, places), places), COUNTED), "counted-bigrams")

    frequent = pairs[pairs > 0]
    numbers = np.bincount(frequent[frequent <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].astype(np.int64)
    for r in counted.filter("kind = 3").select("data").collect():  # seven numbers for each group
        numbers += _from_bytes(r[0], np.dtype("<i8"))
    d = discounts(numbers.tolist())

    def weigh(batches):
        for (data,) in slices(batches, 1):
            for block in data:
                c = _from_bytes(block, CONTEXT)
                mass = c["more"] + sum(c[f"r{r + 1}"] * (r + 1) * x for r, x in enumerate(d))
                count = c["more"] + sum(c[f"r{r}"] * float(r) for r in range(1, DISCOUNTED + 1))
                yield _batch([c["u"].astype(np.int64), c["p"].astype(float), mass, count], CONTEXTS)

    def asked(kind: int) -> DataFrame:
        return counted.filter(F.col("kind") == kind).select("data").mapInArrow(_asked, "asked long, by long")

    p_of_word = F.greatest("n", F.lit(1)) / F.lit(float(vocabulary.tokens + 1))
    none = F.lit(0.0)
    contexts = materialize(
        counted.filter("kind = 2").select("data").mapInArrow(weigh, CONTEXTS)
        .unionAll(asked(4).join(words, F.col("asked") == F.col("word")).select("by", p_of_word, none, none))
        .groupBy("u").agg(*[F.sum(c).alias(c) for c in ("p", "mass", "count")]), "contexts")
    # One row for each listed word at most.
    sums = contexts.filter("u >= 0").select("u", "p", "mass").toArrow()
    p, mass = np.zeros(vocabulary.size + 1), np.zeros(vocabulary.size + 1)
    p[sums["u"].to_numpy()], mass[sums["u"].to_numpy()] = sums["p"].to_numpy(), sums["mass"].to_numpy()
    at = np.flatnonzero(pairs)
    if len(at):
        u, v, r = vocabulary.top[at // vocabulary.frequent], vocabulary.top[at % vocabulary.frequent], pairs[at]
        np.add.at(p, u, vocabulary.p(v))
        np.add.at(mass, u, r * np.where(r <= DISCOUNTED, d[np.minimum(r, DISCOUNTED) - 1], 1.0))
    alpha = np.log10((1 - mass / (vocabulary.counts + 1.0)) / np.maximum(1 - p, 1e-12))

    weight = F.log10((1 - F.col("mass") / (F.col("count") + 1)) / F.greatest(1 - F.col("p"), F.lit(1e-12)))
    scores = counted.filter("kind < 2").groupBy("place").applyInPandas(_add_documents(alpha, np.log10(d)), "key long, score double")
    scores = scores.unionAll(asked(5).join(words, F.col("asked") == F.col("word")).select("by", F.log10(p_of_word))).unionAll(
        asked(6).join(contexts.filter("u < 0"), F.col("asked") == F.col("u")).select("by", weight)).groupBy("key").agg(F.sum("score").alias("score"))
    known = first.filter("kind = 1").join(words.select("word", F.col("n").alias("c")), F.col("b") == F.col("word")).groupBy("a").agg(
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_base"))
    base = first.filter("kind = 2").select(F.col("a").alias("key"), "n", "b", "base").join(known, F.col("key") == F.col("a"), "left")
    return base.join(scores, F.coalesce(base["key"], F.lit(0)) == scores["key"], "left").select(
        base["key"].alias(key), F.col("n").alias("n_tokens"), (F.col("b") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.types + 1)))).alias("base_score"),
        "score")


def _route(count, places: int):
    """Groups of bigrams are counted; groups of finished sums are only dealt to their documents' places."""
    def route(group: pd.DataFrame) -> pd.DataFrame:
        if group["place"].iloc[0] >= 0:
            return count(group)
        sums = np.concatenate([_from_bytes(b, SUMS) for b in group["data"]])
        out = [(0, *x) for x in zip(*_split(_spread(sums["doc"], places), sums))] if len(sums) else []
        return pd.DataFrame(out, columns=["kind", "place", "data"])

    return route


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, having learned from the six sevenths that are not held out."""
    docs = corpus_table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
