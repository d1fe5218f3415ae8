"""Language identification with interpolated Kneser-Ney character models.

For every language a model of four-letter sequences is trained on labelled texts. All languages share
sorted arrays of hashed sequences, with one column of log probabilities for each language. A text gets
the language with the lowest cross-entropy per letter. The score is the share of that language's
calibration texts that fit no better; a text that fits much worse than nearly all of them is rejected.

Texts are lower-cased, and everything between letters counts as one space. The models are fitted on at
most ``max_texts`` labelled texts per language, chosen by hash; predictions read whole texts.

Defined results: a NULL text or one without letters is ``und`` with score 0 and is rejected; so is every
text when there is nothing to learn from; ties go to the language first in alphabetical order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.shared_files import slices
from feedlens.llm.tables import corpus_table, remainder

UNDETERMINED = "und"
ORDER = 4
# Longer texts are scored in pieces of this many characters; a piece starts without context.
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageSettings:
    max_texts: int = 1500
    discount: float = 0.75
    # Every tenth chosen text calibrates the score instead of being counted.
    calibration_fold: int = 10
    # Bits per letter beyond the 99th percentile of the calibration texts at which a text is rejected.
    margin_bits: float = 1.0


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.uint32)


def letter_sequences(text: str) -> np.ndarray:
    """A hash for each position of the cleaned text: its last four letters, 16 bits each.

    Letters beyond the basic plane share values with others. The text is framed by spaces."""
    symbols = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 32) | (symbols[:-1] != 32)
    symbols = symbols[keep].astype(np.uint64) & np.uint64(0xFFFF)
    if not (symbols != 32).any():
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint64), symbols])
    hashed = np.zeros(len(symbols), dtype=np.uint64)
    for i in range(ORDER):
        hashed = (hashed << np.uint64(16)) | padded[i:i + len(symbols)]
    return hashed


def _pieces(text: str):
    return (letter_sequences(text[i:i + PIECE]) for i in range(0, len(text), PIECE))


class CharacterModels:
    """Kneser-Ney models of several languages over shared sorted arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], discount: float):
        self.languages = sorted(counts)
        keys = {order: [] for order in range(1, ORDER + 1)}
        per_language = {}
        for lang in self.languages:
            hashed, seen = counts[lang]
            grams = {ORDER: (hashed, seen.astype(np.float64))}
            for order in range(ORDER - 1, 0, -1):  # how many different letters precede each shorter sequence
                longer = grams[order + 1][0] & np.uint64((1 << 16 * order) - 1)
                grams[order] = tuple(np.unique(longer, return_counts=True))
            per_language[lang] = grams
            for order in keys:
                keys[order].append(grams[order][0])
        self.keys = {order: np.unique(np.concatenate(k)) for order, k in keys.items()}
        self.contexts, self.weights, self.logs = {}, {}, {}
        for order in range(1, ORDER + 1):
            self.contexts[order] = np.unique(self.keys[order] >> np.uint64(16))
            self.logs[order] = np.zeros((len(self.keys[order]), len(self.languages)), dtype=np.float32)
            self.weights[order] = np.zeros((len(self.contexts[order]) + 1, len(self.languages)), dtype=np.float32)
        self.floor = -np.log2(len(self.keys[1]) + 1.0)  # the uniform model below single letters
        for column, lang in enumerate(self.languages):
            below = None
            for order in range(1, ORDER + 1):
                below = self._fill(order, column, per_language[lang][order], below, discount)

    def _fill(self, order: int, column: int, grams, below, discount: float) -> np.ndarray:
        """Probabilities of all shared sequences of one order in one language, each the discounted share
        of its own count plus the context's left-over weight times the shorter sequence's probability."""
        hashed, seen = grams
        keys, contexts = self.keys[order], self.contexts[order]
        own = np.zeros(len(keys))
        own[np.searchsorted(keys, hashed)] = seen
        at = np.searchsorted(contexts, keys >> np.uint64(16))
        total = np.bincount(at, own, len(contexts))
        followers = np.bincount(at, own > 0, len(contexts))
        left = np.where(total > 0, discount * followers / np.maximum(total, 1), 1.0)
        if below is None:
            shorter = np.full(len(keys), 2.0 ** self.floor)
        else:
            shorter = below[np.searchsorted(self.keys[order - 1], keys & np.uint64((1 << 16 * (order - 1)) - 1))]
        probability = np.maximum(own - discount, 0) / np.maximum(total, 1)[at] + left[at] * shorter
        self.logs[order][:, column] = np.log2(probability)
        self.weights[order][:-1, column] = np.log2(left)
        return probability

    def log_probabilities(self, hashed: np.ndarray) -> np.ndarray:
        """Summed log2 probability of the positions, one number for each language."""
        total = np.zeros(len(self.languages))
        for order in range(ORDER, 0, -1):
            keys = self.keys[order]
            wanted = hashed & np.uint64((1 << 16 * order) - 1)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[at] == wanted
            total += self.logs[order][at[found]].sum(axis=0, dtype=np.float64)
            hashed = hashed[~found]
            if not len(hashed):
                return total
            context = (hashed & np.uint64((1 << 16 * order) - 1)) >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            at[self.contexts[order][at] != context] = len(self.contexts[order])  # unseen context: all weight is left
            total += self.weights[order][at].sum(axis=0, dtype=np.float64)
        return total + len(hashed) * self.floor

    def cross_entropies(self, text: str) -> np.ndarray | None:
        """Bits per letter in each language; None for a text without letters."""
        letters, total = 0, np.zeros(len(self.languages))
        for hashed in _pieces(text):
            letters += len(hashed)
            total += self.log_probabilities(hashed)
        return -total / letters if letters else None


@dataclass
class LanguageIdentifier:
    models: CharacterModels | None
    calibration: dict[str, np.ndarray]
    margin_bits: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its score from 0 to 1, and whether the text is rejected."""
        bits = self.models.cross_entropies(text) if self.models and text else None
        if bits is None:
            return UNDETERMINED, 0.0, True
        best = int(bits.argmin())
        lang = self.models.languages[best]
        seen = self.calibration.get(lang)
        if seen is None or not len(seen):
            return lang, 1.0, False
        score = 1.0 - np.searchsorted(seen, bits[best]) / (len(seen) + 1.0)
        return lang, float(score), bool(bits[best] > np.quantile(seen, 0.99) + self.margin_bits)


def _count(batches):
    for lang, texts in slices(batches):
        for name in set(lang):
            found = [h for n, t in zip(lang, texts) if n == name and t for h in _pieces(t)]
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "hashed", "n"])


def train(labelled: DataFrame, settings: LanguageSettings = LanguageSettings(), text: str = "text", lang: str = "lang") -> LanguageIdentifier:
    """Fit on the rows of ``labelled`` that have a text and a language.

    What reaches the driver are the letter sequences of at most ``max_texts`` texts per language."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageIdentifier(None, {}, settings.margin_bits)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, settings.max_texts / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = rows.filter(place < F.element_at(share, F.col("lang")) * 1_000_000)
    held = F.pmod(F.xxhash64(F.lit("calibration"), F.col("text")), F.lit(settings.calibration_fold)) == 0
    counted = chosen.filter(~held).mapInArrow(_count, "lang string, hashed long, n long").groupBy("lang", "hashed").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return LanguageIdentifier(None, {}, settings.margin_bits)
    counts = {}
    for name, part in counted.groupby("lang"):
        hashed = part["hashed"].to_numpy().view(np.uint64)
        order = np.argsort(hashed)
        counts[name] = hashed[order], part["n"].to_numpy()[order]
    models = CharacterModels(counts, settings.discount)

    def measure(batches):
        for names, texts in slices(batches):
            bits = [(n, models.cross_entropies(t)) for n, t in zip(names, texts) if n in counts]
            bits = [(n, float(b[models.languages.index(n)])) for n, b in bits if b is not None]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in bits], pa.string()), pa.array([b for _, b in bits], pa.float64())], ["lang", "bits"])

    measured = chosen.filter(held).mapInArrow(measure, "lang string, bits double").toPandas()
    return LanguageIdentifier(models, {name: np.sort(part["bits"].to_numpy()) for name, part in measured.groupby("lang")}, settings.margin_bits)


def identify(docs: DataFrame, identifier: LanguageIdentifier, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; input columns of these names are replaced."""
    results = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    carried = [c for c in docs.columns if c.lower() not in results]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col(text).alias("text"))

    def predict(batches):
        for batch in batches:
            found = [identifier.predict(t) for (texts,) in slices([batch.select(["text"])]) for t in texts]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(results.values())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *results])

    out = rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
    return out.select(*[F.col("row")[c].alias(c) for c in carried], *results)


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, having learned from the two thirds that are not held out."""
    docs = corpus_table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    identifier = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), identifier).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
