"""Quality rules: drop texts that are too short, repeat themselves, or do not look like running text.

The last rule compares two histograms of a text, of its character classes and of its most common
function words, with references for each language, by Jensen-Shannon distance (base 2, 0 to 1). The
references are means over all documents of the language. A text is kept if it is close enough to the
reference of any language. Guards on the text's length keep short texts from being judged by them; a
text that is long enough but has no common word at all is at the greatest distance, 1.

Everything is built-in column functions. Texts are measured once, row by row; the measured rows are
written to the session's shared folder, from where both the references and the verdicts are computed.

Defined results: NULL or blank text has no words and fails the length rule; repeated rows are judged
alike; with no document in a known language there is no reference and the length and repetition rules
decide alone; a text whose stated language has no reference is not judged by its common words; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import BLANK_RUN, BLANKS, corpus_table
from feedlens.sources.sinks import materialize

# Frequent function words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}
SYMBOLS = "#*$%&|<>"
# Classes of the characters that are neither blank nor lower-case letters; what remains is one more class.
OTHER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r".,;:!?'\"()\-", SYMBOLS)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    # Character classes count from this many characters, common words from this many words of any kind.
    min_characters: int = 200
    min_compared_words: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.7


def words_of(text: Column) -> Column:
    """The runs of non-blank characters of a text; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def window_keys(words: Column, bits: Column) -> Column:
    """One long for each window of three words, sorted: the window's hash, with its low ``bits`` (enough
    for the number of words) replaced by the window's position. Equal windows become neighbours."""
    key = lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long"))
    return F.sort_array(F.slice(F.transform(words, key), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))


def repeated_positions(keys: Column, bits: Column) -> Column:
    """The positions, ascending, of the windows that equal another one. Only neighbours are compared."""
    same = lambda key, other: F.call_function("shiftrightunsigned", key.bitwiseXOR(other), bits) == 0
    found = F.filter(keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1)))
    return F.sort_array(F.transform(found, lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))


def _vocabulary(common_words: dict) -> list[str]:
    return sorted({w for words in common_words.values() for w in words})


def _letters(common_words: dict) -> str:
    """One character for each common word, in the vocabulary's order."""
    return "".join(chr(ord("0") + i) for i in range(len(_vocabulary(common_words))))


def common_word_letters(words: Column, common_words: dict = COMMON_WORDS) -> Column:
    """A text's common words in their order, each written as its one letter."""
    vocabulary = _vocabulary(common_words)
    listed = F.array(*map(F.lit, vocabulary))
    letter = lambda w: F.substring(F.lit(_letters(common_words)), F.array_position(listed, w).cast("int"), F.lit(1))
    return F.array_join(F.transform(F.filter(words, lambda w: w.isin(vocabulary)), letter), "")


def letter_histogram(letters: Column, common_words: dict = COMMON_WORDS) -> Column:
    """Counts of each common word, in alphabetical order."""
    count = lambda c: (F.length(letters) - F.length(F.replace(letters, F.lit(c), F.lit("")))).cast("double")
    return F.array(*map(count, _letters(common_words)))


def measure_texts(docs: DataFrame, carry: list[str], text: str = "text", common_words: dict = COMMON_WORDS) -> DataFrame:
    """The columns ``carry`` of ``docs`` in the struct ``row``, the counts, and both histograms.

    Each step selects what the next one uses several times, so that nothing is evaluated twice."""
    content = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("string")
    full_line = lambda line: F.btrim(line, F.lit(BLANKS)) != ""
    out = docs.select(
        row.alias("row"), content.alias("text"), words_of(F.col(text)).alias("words"),
        F.regexp_replace(content, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("rest"),
        F.transform(F.filter(F.split(content, "\n"), full_line), lambda line: F.xxhash64(line)).alias("lines"),
    )
    out = out.select("*", F.length(F.bin(F.size("words").cast("long"))).alias("bits"), F.length(F.concat_ws("", "words")).alias("word_chars"))
    out = out.select("*", window_keys(F.col("words"), F.col("bits")).alias("keys"), common_word_letters(F.col("words"), common_words).alias("letters"))
    out = out.select("*", repeated_positions(F.col("keys"), F.col("bits")).alias("at"))
    covered = F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3))))
    classes = [F.length(F.regexp_replace("rest", f"[^{c}]+", "")) for c in OTHER_CLASSES]
    out = out.select(
        "row", "letters", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        F.length("text").alias("n_characters"), F.length("rest").alias("n_rest"), F.array(*classes).alias("classes"),
    )
    known = sum((F.col("classes")[i] for i in range(1, len(classes))), F.col("classes")[0])
    histogram = [F.col("n_characters") - F.col("word_chars"), F.col("word_chars") - F.col("n_rest"),
                 *[F.col("classes")[i] for i in range(len(classes))], F.col("n_rest") - known]
    return out.select(
        "row", F.col("classes")[OTHER_CLASSES.index(SYMBOLS)].cast("long").alias("n_symbols"), *[c for c in COUNTS if c != "n_symbols"],
        F.array(*[h.cast("double") for h in histogram]).alias("characters"),
        letter_histogram(F.col("letters"), common_words).alias("common"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _entropy(values: Column) -> Column:
    """Shannon entropy in bits of shares that add up to one."""
    return F.aggregate(values, F.lit(0.0), lambda total, v: total - F.when(v > 0, v * F.log2(v)).otherwise(F.lit(0.0)))


def shares(measured: DataFrame, *names: str) -> DataFrame:
    """Scale the histograms ``names`` to a sum of one (NULL if empty) and add their sums as ``<name>_total``."""
    def scaled(name: str) -> Column:
        total = F.col(f"{name}_total")
        return F.when(total > 0, F.transform(name, lambda v: v / total))

    totals = measured.select("*", *[_sum(F.col(n)).alias(f"{n}_total") for n in names])
    return totals.withColumns({n: scaled(n) for n in names})


def jensen_shannon(parts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram's shares from a reference's: the root of the mixture's
    entropy less the mean of both entropies."""
    reference = [r / sum(reference) for r in reference]
    own = -sum(r * math.log2(r) for r in reference if r > 0)
    mixed = F.zip_with(parts, F.array(*map(F.lit, reference)), lambda p, q: (p + q) / 2)
    divergence = _entropy(mixed) - (_entropy(parts) + own) / 2
    return F.when(parts.isNotNull(), F.sqrt(F.greatest(divergence, F.lit(0.0))))


def language_references(measured: DataFrame, lang: Column, common_words: dict = COMMON_WORDS) -> dict:
    """Per language of ``common_words``, the mean character and word histograms over all its texts (as
    shares, so a long text weighs no more than another): one small row for each language."""
    sizes = {"characters": len(OTHER_CLASSES) + 3, "common": len(_vocabulary(common_words))}
    means = [F.coalesce(F.avg(F.col(n)[i]), F.lit(0.0)) for n, size in sizes.items() for i in range(size)]
    rows = measured.filter(lang.isin(*common_words) & (F.col("n_words") > 0)).groupBy(lang.alias("lang")).agg(*means).collect()
    cut = 1 + sizes["characters"]
    return {r[0]: (list(r[1:cut]), list(r[cut:])) for r in rows}


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(), references: dict | None = None,
                  carry: list[str] | None = None, text: str = "text", lang: str = "lang",
                  common_words: dict = COMMON_WORDS) -> DataFrame:
    """The columns ``carry`` of ``docs`` (all by default) with the text's counts, ``base_failed``,
    ``character_distance``, ``word_distance`` and ``kept``. Carried columns that have the name of a
    result are replaced. ``references`` holds those of an earlier corpus; else they come from ``docs``."""
    results = (*COUNTS, "base_failed", "kept", "character_distance", "word_distance")
    carry = [c for c in (docs.columns if carry is None else carry) if c.lower() not in results]
    measured = materialize(measure_texts(docs, list(dict.fromkeys([*carry, lang])), text, common_words), "quality")
    measured = shares(measured, "characters", "common")
    if references is None:
        references = language_references(measured, F.col("row")[lang], common_words)
    references = {name: (c, w) for name, (c, w) in references.items() if sum(c) > 0 and sum(w) > 0}
    usable = list(references.values())
    nearest = lambda column, i: F.array_min(F.array(*[jensen_shannon(F.col(column), r[i]) for r in usable])) if usable else F.lit(None).cast("double")
    # Common words say nothing about a text in a language whose common words are not listed.
    listed = F.col("row")[lang].isNull() | F.col("row")[lang].isin(*references)
    compared = (F.col("n_words") >= rules.min_compared_words) & listed
    without = F.when(compared & (F.col("common_total") == 0), F.lit(1.0 if usable else None).cast("double"))
    rows = measured.select(
        "*", nearest("characters", 0).alias("character_distance"), F.coalesce(nearest("common", 1), without).alias("word_distance"),
        ((F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))).alias("base_failed"))
    far = ((F.col("characters_total") >= rules.min_characters) & (F.col("character_distance") > rules.max_character_distance)) | (
        compared & (F.col("word_distance") > rules.max_word_distance))
    rows = rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
    return rows.select(*[F.col("row")[c].alias(c) for c in carry], *results)


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return judge_quality(corpus_table(spark, root, "documents"), carry=["doc_id"])
