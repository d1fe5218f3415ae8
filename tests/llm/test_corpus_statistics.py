"""Source comparison, phrase mining and sharding against plain Python versions, on rows made up for these tests
with NULLs, empty and long texts, ties, repeated rows and columns that have the names of results."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import phrases, shards, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank int, shard string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus():
    rng = random.Random(3)
    stock = ["The", "the", "and", "né", "x1y", "of the", "in the end", "stone", "rare,", "\tto", "É", "Ünit", "b.", "a\x0bc", "  two"]
    rows = []
    for i in range(240):
        own = rng.sample(stock, 5) + [f"w{rng.randint(0, 400)}"]
        rows.append((i, " ".join(rng.choices(own, k=rng.randint(1, 60))), ("en", "fr", None)[i % 3], f"s{i % 4}" if i % 5 else "hot"))
    passage = "one fine day the fox met the crow. " * 40
    rows += [(300 + i, passage, "en", "copies") for i in range(6)] + [(305, passage, "en", "copies"), (None, "left alone", "en", None)]
    rows += [(400, None, "en", "s1"), (401, "", "de", "empty"), (402, "12 34", "de", "other"), (403, "long words " * 20_000, "fr", "hot")]
    return [(*r, 7, "taken") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_audit(min_documents, top):
    held, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in corpus():
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        groups = {s: c for (own, s), c in counts.items() if own == lang}
        share, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        price = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups:
            found = {"pair": [(-sum(price(share[s][t], share[o][t]) for t in kept), o.encode()) for o in groups if o != s],
                     "term": [(-price(share[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and share[s][t] > whole[t]]}
            out += [(lang, s, part, item.decode(), -value, i) for part, rows in found.items()
                    for i, (value, item) in enumerate(sorted(rows)[:top if part == "term" else None], 1)]
    return sorted(out)


def test_source_audit_equals_plain_python(docs, empty):
    for settings in (source_divergence.DivergenceSettings(), source_divergence.DivergenceSettings(min_documents=2, top_terms=3, block=8, held_terms=50)):
        got = sorted(map(tuple, source_divergence.audit_sources(docs, settings).collect()))
        assert got == plain_audit(settings.min_documents, settings.top_terms)
    assert source_divergence.audit_sources(empty).count() == 0


def test_shares_are_exact_for_counts_beyond_64_bit_products():
    counts, total, terms = [0, 7, 10**12, 3 * 10**14], 10**15, 12_345
    assert source_divergence.shares(np.array(counts), total, terms).tolist() == [1 + 10**9 * (n + 2) // (total + 2 * terms) for n in counts]


def plain_phrases(min_count, max_words, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in corpus():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= frequent[p]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_mined_phrases_equal_plain_python(docs, empty):
    for settings in (phrases.PhraseSettings(min_count=20), phrases.PhraseSettings(max_words=3, min_count=4, top=25, chunk_words=3, held_phrases=40, held_hashes=100)):
        got = sorted(map(tuple, phrases.mine_phrases(docs, settings).collect()))
        assert got and got == plain_phrases(settings.min_count, settings.max_words, settings.top)
    assert phrases.mine_phrases(empty).count() == 0


def test_recurring_passages_share_chunks():
    passage = " ".join(f"word{i}" for i in range(400))
    settings = phrases.PhraseSettings(chunk_words=8)
    one, other = (Counter(phrases.parse(f"{start} {passage} {end}".encode(), settings)) for start, end in (("a b c", "x"), ("other", "y z")))
    assert sum((one & other).values()) >= len(one) - 4


def test_shards_have_equal_bytes_and_gapless_slots(docs, empty):
    settings = shards.ShardSettings(shards=4)
    rows = shards.deal_to_shards(docs, settings).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in corpus())
    assert rows[0]["rank"] == 7 and all(r.shard in range(4) for r in rows)
    order = sorted(rows, key=lambda r: (r.shard, r.slot))
    for number in range(4):
        assert [r.slot for r in order if r.shard == number] == list(range(sum(r.shard == number for r in rows)))
    assert [r.doc_id for r in order] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    assert shards.deal_to_shards(empty, settings).count() == 0


def test_a_key_with_most_rows_is_spread(spark, scratch):
    docs = spark.range(6000).selectExpr("if(id < 5000, 'hot', string(id)) as url", "repeat('é', int(id % 50)) as text")
    dealt = shards.deal_to_shards(docs, shards.ShardSettings(shards=5, draws=2), key="url")
    sizes = [r[1] for r in dealt.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 200
    shards.write_shards(dealt, f"{scratch}/shards", rows_per_file=500)
    assert spark.read.parquet(f"{scratch}/shards").filter("shard = 2").count() == dealt.filter("shard = 2").count()
