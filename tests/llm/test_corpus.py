"""The corpus operators on small rows made up for these tests: plain Python versions, exact round trips,
held-out accuracy, and odd rows (NULLs, empty and long texts, repeated rows, clashing column names)."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from feedlens.llm import decontamination, jaccard_join, katz, language_id, packing, quality, token_counts, token_files, url_filter, warc
from feedlens.llm.encoder import TextEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, kept boolean, score double, n_tokens long"
SYLLABLES = {"en": ["the", "ing", "and", "er", "th"], "fr": ["eux", "é", "que", "le", "ou"]}


def words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


def corpus():
    rng = random.Random(5)
    rows = []
    for i in range(60):
        lang = ("en", "fr")[i % 2]
        rows.append([i, " ".join(words(rng, lang, rng.randint(60, 200))), lang])
    near = rows[0][1].split()
    near[10:12] = ["other", "words"]
    rows += [[60, rows[1][1], "fr"], [61, " ".join(near), "en"], [62, None, None], [63, "", "en"], [64, " \n\t", None],
             [65, "short text", "en"], [66, "12 34 !!", "en"], [67, "x" * 300_000, "en"], [68, "one two " * 400, "en"]]
    return [(*r, True, 1.0, 7) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_equal_plain_python(docs, empty):
    got = {r.doc_id: r for r in quality.judge_quality(docs, carry=["doc_id"]).collect()}
    for doc_id, text, *_ in corpus():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert got[5].kept and not got[62].kept and not got[68].kept
    assert quality.judge_quality(empty).count() == 0


def test_prose_in_a_language_without_a_word_list_is_kept(spark):
    rng = random.Random(6)
    prose = lambda words, n: " ".join(rng.choices(words, k=n))
    rows = [(i, prose([*quality.COMMON_WORDS["en"], "house", "river"], 120), "en") for i in range(40)]
    rows += [(100, prose(["casa", "fiume", "pietra", "sasso", "gatto", "pane", "vento", "notte"] + [f"parol{c}" for c in "abcdefghij"], 120), "it")]
    kept = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), quality.QualityRules(max_character_distance=1.0, max_repeat_percent=100))
    assert kept.filter("doc_id = 100").first().kept


def test_long_texts_with_few_common_words_are_dropped(spark):
    rng = random.Random(8)
    prose = [(i, " ".join(rng.choices([*quality.COMMON_WORDS["en"], "house", "river", "stone"], k=120)), "en") for i in range(40)]
    names = [f"item{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    menus = [(100, " ".join(names), "en"), (101, " ".join(["with", *names]), "en")]  # made up for the test
    rows = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(prose + menus, "doc_id long, text string, lang string"),
                                                       quality.QualityRules(max_character_distance=1.0)).collect()}
    assert rows[100].word_distance == 1 and not rows[100].base_failed and not rows[101].base_failed
    assert {i for i, r in rows.items() if not r.kept} == {100, 101}


def test_language_of_held_out_texts(docs, empty):
    model = language_id.train(docs.filter("doc_id % 3 != 1"))
    rows = language_id.identify(docs, model).collect()
    assert all(r.lang_pred == r.lang for r in rows if r.doc_id < 60)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {62, 63, 64, 66}
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].n_tokens == 7
    assert language_id.identify(docs, language_id.train(empty)).filter("lang_pred != 'und'").isEmpty()


def test_character_probabilities_add_up_to_one():
    sample = language_id.letter_sequences("the thing and the other thing")
    model = language_id.CharacterModels({"en": np.unique(sample, return_counts=True)}, 0.75)
    letters = np.append(model.keys[1], np.uint64(ord("z")))  # one letter stands for all unseen ones
    for context in np.unique(sample >> np.uint64(16)):
        grams = (context << np.uint64(16)) | letters
        assert sum(2.0 ** model.log_probabilities(grams[i:i + 1])[0] for i in range(len(grams))) == pytest.approx(1, abs=1e-5)


def edit_distance_inside(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[-1] + 1))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 20)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 40)))
        assert decontamination.best_match(pattern, text, 99)[0] == edit_distance_inside(pattern, text)


def test_every_copy_within_the_error_budget_is_found():
    rng = random.Random(12)
    items = [(i, " ".join(words(rng, "en", rng.randint(3, 40)))) for i in range(12)]
    finder = decontamination.PassageFinder(items, decontamination.MatchSettings())
    for i, item in items * 8:
        text = list(item)
        for _ in range(rng.randint(0, len(item) // 10)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "z"])
        text = decontamination.normalised(f"some words {''.join(text)} and more")
        found = {hit[0]: hit[1] for hit in finder.find(text)}
        assert {n: edit_distance_inside(t, text) for n, t in items if edit_distance_inside(t, text) <= len(t) // 10} == found


def test_passages_with_few_errors_are_found(spark, docs, empty):
    passage = " ".join(words(random.Random(9), "en", 30))
    changed = passage[:40] + "zz" + passage[43:90] + passage[91:]
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "tiny")], "item_id long, text string")
    more = spark.createDataFrame([(100, "before " + passage.upper() + " after"), (101, "Before\n" + changed)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_passages(docs.select("doc_id", "text").unionAll(more), items).collect()}
    assert {key for key in found if key[1] != 4} == {(100, 1), (101, 1)}
    assert found[100, 1].distance == 0 and found[101, 1].distance == edit_distance_inside(passage, decontamination.normalised(changed))
    assert (found[100, 1].start, found[100, 1].end) == (7, 7 + len(passage))
    assert decontamination.decontaminate(docs, items).count() == docs.count()
    assert decontamination.decontaminate(empty, items).count() == 0


def test_links_equal_brute_force(spark, docs, empty):
    rng = random.Random(3)
    rows = [(r[0], r[1]) for r in corpus()]
    base = words(rng, "en", 150)
    for i in range(150):  # a group in which some texts are linked only through others
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "".join(rng.choices("abcdef", k=6))
        rows.append((1000 + i, " ".join(copy)))
    rows += [(2000, None), (2001, rows[4][1] + " more"), (2002, rows[4][1].upper())]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = jaccard_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {i: (len(s), find(i)) for i, s in sets.items()}
    in_blocks = jaccard_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string"), jaccard_join.JoinSettings(paired=2, hubs=8))
    assert {r.doc_id: r.component_id for r in in_blocks.collect()} == {i: find(i) for i in sets}
    assert jaccard_join.link_texts(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    linked = 0
    for size in [*range(1, 60), 100, 450, 3000] * 6:
        one = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
        common = np.sort(rng.permutation(one)[:rng.integers(0, size + 1)])
        lost, new = rng.integers(0, size // 8 + 2, 2)
        two = np.unique(np.concatenate([rng.permutation(one)[lost:], rng.integers(0, 1 << 64, new, np.uint64)]))
        if len(two) and not np.array_equal(one, two) and 100 * len(np.intersect1d(one, two)) >= percent * len(np.union1d(one, two)):
            linked += 1
            assert len(np.intersect1d(*[jaccard_join.signatures(s, common, percent) for s in (one, two)]))
    assert linked > 80


def test_texts_with_one_phrase_in_common_share_no_signature():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 1 << 64, 3, np.uint64)
    found = [jaccard_join.signatures(np.unique(np.append(rng.integers(0, 1 << 64, 450, np.uint64), phrase)), phrase[:0], 85) for _ in range(100)]
    assert sum(map(len, found)) - len(np.unique(np.concatenate(found))) < 30


def test_links_of_a_large_group_grow_with_its_texts(spark):
    rng = random.Random(4)
    base = words(rng, "en", 300)
    texts = []
    for i in range(120):  # all of them link with each other
        copy = list(base)
        copy[rng.randrange(300)] = f"w{i}"
        texts.append((i, " ".join(copy)))
    rows = spark.createDataFrame(texts, "key long, text string")
    settings = jaccard_join.JoinSettings(hubs=70)
    sets = {i: jaccard_join.ngram_set(t, 4) for i, t in texts}
    nodes = {i: jaccard_join._node(s) for i, s in sets.items()}
    pairs = spark.createDataFrame([(nodes[a], len(sets[a]), nodes[b], len(sets[b])) for a in sets for b in sets if a > b], "node long, size long, hub long, hub_size long")
    keys = spark.createDataFrame([(n, i) for i, n in nodes.items()], "node long, key long")
    links = jaccard_join.compare(pairs, rows, keys, settings)
    assert links.count() < 5 * len(texts)
    assert {r.component for r in jaccard_join.connected_components(links).collect()} == {min(nodes.values())}


def test_rows_that_repeat_a_key_have_the_links_of_all_their_texts(spark):
    rng = random.Random(8)
    one, two, three = (" ".join(words(rng, "en", 90)) for _ in range(3))
    rows = [(7, one), (7, one), (7, two), (3, one + " end"), (9, two + " end"), (5, three), (8, None), (None, three)]
    got = jaccard_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {(7, 3), (3, 3), (9, 3), (5, 5), (8, 8), (None, None)}


def test_equal_words_have_equal_hashes_wherever_they_stand():
    words = b"a " * 50_000 + b"Foo" + b" x" * 70_000 + b"\t" + b"y" * 200_000 + b"\n foo"  # longer than a span
    hashed = jaccard_join.word_hashes(words)
    assert len(hashed) == 120_003 and len(set(hashed.tolist())) == 4 and hashed[50_000] == hashed[-1]
    assert len(jaccard_join.word_hashes(b"")) == len(jaccard_join.word_hashes(b" \n")) == 0


@pytest.mark.parametrize("held", [5, 1 << 21])
def test_overlaps_are_counted_in_slices(monkeypatch, held):
    monkeypatch.setattr(jaccard_join, "MATCHES", held)
    rng = np.random.default_rng(3)
    sets = {key: np.unique(rng.integers(0, 40, 5 * key).astype(np.uint64)) for key in range(7)}
    rows = [(key, 0, place, 1, sets[key].tobytes()) for key in sets for place in ([-1, key] if key < 3 else [-1])]
    out = jaccard_join._count_overlaps(pd.DataFrame(rows + rows[:3], columns=["node", "block", "place", "meeting", "grams"]))
    assert {r.node: list(r.overlaps) for r in out.itertuples()} == {
        key: [len(np.intersect1d(own, sets[hub])) for hub in range(3)] for key, own in sets.items()}


def test_token_files_round_trip(docs, scratch):
    encoder = TextEncoder(default_tokenizer())
    files = token_files.write_token_files(docs, scratch, default_tokenizer())
    start = 0
    rows = {r.doc_id: r for r in token_files.read_token_files(files, scratch).collect()}
    for doc_id, text, *_ in corpus():
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert rows[doc_id].ids == ids and rows[doc_id].start == start
        start += len(ids)


def test_new_words_are_encoded_together_and_equal_the_tokenizer(monkeypatch):
    texts = ["", " ", "one", "one two", " one", "one ", "one  two", "one \ntwo", "one\n two", "it's\ttwo\n\nlines, it's", "a\u00a0b \u3000c",
             "one <|endoftext|> two", "x<|endoftext|>", "naïve Straße 東京都 привет 🙂 ½ ²", "\x1c a", "a \x85 b", "Ġone Ġ two", "don't 's 're 12ab"]
    texts += [" ".join(f"word{i}{'.,!'[i % 3]}" for i in range(n, n + 400)) for n in range(0, 2000, 200)]
    for remembered in (64 << 20, 1000):
        encoder = TextEncoder(default_tokenizer(), remembered)
        calls, encode = [], encoder._encode
        monkeypatch.setattr(encoder, "_encode", lambda text: calls.append(text) or encode(text))
        for part in (texts, texts[::-1], texts[3:9]):
            got = encoder.encode(pa.array(part))
            assert [ids.tolist() for ids in got] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in part]
            assert len(calls) <= len(part) + 1  # not one for each new word
            calls.clear()
    assert encoder.encode(pa.array([], pa.string())) == []


def test_blocks_hold_any_values():
    rng = np.random.default_rng(1)
    for size in (1, 5, 1024):
        for top in (1, 50_000, 2**32):
            ids = rng.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
            ids[0] = top - 1
            assert (token_files.decode_block(token_files.encode_block(ids), 0, size) == ids).all()


def test_unigram_counts_equal_the_tokenizer(docs):
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    full = [("<unk>", 0.0), *vocabulary, *[(f"<0x{b:02X}>", -99.0) for b in range(256)]]
    counter = token_counts.TokenCounter(vocabulary)
    counter.unknown = -99.0 - token_counts.UNKNOWN_PENALTY
    plain = Tokenizer(models.Unigram(full, 0, True))
    plain.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    for text in ["the thing", " two  blanks ", "éé\n中文 ok", "", "don't stop 42 times"]:
        assert counter.count(text) == len(plain.encode(text).ids), text
    assert token_counts.count_tokens(docs, vocabulary).filter("doc_id = 62").first().n_tokens == 0


def test_bucket_bounds_have_the_least_padding():
    rng, steps = random.Random(4), list(range(1, 9))
    for _ in range(20):
        histogram = {n: (c := rng.randint(1, 9), c * n) for n in steps}
        cost = lambda bounds: sum(min(b for b in bounds if b >= n) * c - s for n, (c, s) in histogram.items())
        best = min(cost((a, b, 8)) for a in steps for b in steps)
        assert cost(packing.optimal_bounds(histogram, 3)) == best


def test_packed_batches_fit_the_budget(docs, empty):
    settings = packing.PackingSettings(buckets=4, batch_tokens=2000)
    rows = packing.pack(docs, packing.default_ranks(), settings).collect()
    assert len(rows) == docs.count() and all(r.padding >= 0 and r.text != 0 for r in rows)
    size = Counter(r.batch for r in rows)
    assert all(size[r.batch] == 1 or size[r.batch] * r.bucket_length <= 2000 for r in rows)
    assert packing.pack(empty, packing.default_ranks()).count() == 0


def test_buckets_are_as_long_as_their_longest_text(docs):
    longest = {}
    for r in packing.pack(docs, packing.default_ranks(), packing.PackingSettings(buckets=4), carry=["doc_id"]).collect():
        longest.setdefault((r.bucket, r.bucket_length), []).append(r.n_tokens)
    assert len(longest) == 4 and all(length == max(n) for (_, length), n in longest.items())


def test_listed_words_are_found_among_hashes_that_share_leading_bits():
    rng = np.random.default_rng(7)
    close = np.int64(-5_000_000_000) + np.arange(300)
    for listed in (np.unique(np.append(-rng.integers(1, 2**63 - 1, 5000), close)), np.array([-1, -(2**63)]), np.zeros(0, np.int64)):
        words = katz.Vocabulary(listed, np.ones(len(listed)), np.ones(len(listed)), 1, 1, 1, 4)
        asked = np.concatenate([listed, close - 150, -rng.integers(1, 2**63 - 1, 5000)]).astype(np.int64)
        place = {h: i for i, h in enumerate(sorted(listed.tolist()))}
        assert words.numbers(asked).tolist() == [place.get(h, h) for h in asked.tolist()]


def test_back_off_model_scores(docs, empty):
    got = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 5 != 0, katz.KatzSettings(frequent=4)).collect()}
    texts = {r[0]: [*(r[1] or "").split(), "\n"] for r in corpus()}
    counts = Counter(w for i, t in texts.items() if i % 5 for w in t)
    total, types = sum(counts.values()), len(counts)
    for i, tokens in texts.items():
        assert got[i].n_known == sum(counts[w] > 0 for w in tokens) and got[i].train_tokens == total
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens))
        assert -1e9 < got[i].score < 0
    assert got[1].score > got[1].base_score
    assert katz.score_texts(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("vocabulary", [0, 25, 1_000_000])
def test_every_training_word_has_its_own_entry(spark, vocabulary):
    rng = random.Random(6)
    names = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(names[min(399, int(rng.paretovariate(0.6)))] for _ in range(rng.randint(0, 60)))) for i in range(150)]
    texts = {i: ["<s>", *t.split(), "</s>"] for i, t in rows}
    trained = [t for i, t in texts.items() if i % 5]
    words, firsts = Counter(w for t in trained for w in t[1:]), Counter(w for t in trained for w in t[:-1])
    pairs = Counter(p for t in trained for p in zip(t, t[1:]))
    total, numbers = sum(words.values()), Counter(pairs.values())
    d = katz.discounts([numbers[r] for r in range(1, katz.DISCOUNTED + 2)])
    share = lambda u, v: (d[pairs[u, v] - 1] if pairs[u, v] <= katz.DISCOUNTED else 1) * pairs[u, v] / (firsts[u] + 1)
    p = lambda v: max(words[v], 1) / (total + 1)
    after = {u: [v for a, v in pairs if a == u] for u in firsts}
    alpha = {u: (1 - sum(share(u, v) for v in vs)) / (1 - sum(map(p, vs))) for u, vs in after.items()}
    score = lambda u, v: math.log10(share(u, v) if (u, v) in pairs else alpha.get(u, 1) * p(v))
    settings = katz.KatzSettings(vocabulary=vocabulary, frequent=4, bigrams_per_group=1000)
    got = {r.doc_id: r for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0, settings).collect()}
    for i, t in texts.items():
        assert got[i].n_known == sum(words[w] > 0 for w in t[1:])
        assert got[i].score == pytest.approx(sum(map(score, t, t[1:])))


def test_scores_do_not_depend_on_the_sizes_of_groups(docs):
    score = lambda **sizes: {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") % 5 != 0, katz.KatzSettings(frequent=4, **sizes)).collect()}
    assert score(texts_per_group=3, bigrams_per_group=500) == pytest.approx(score())


def test_archives_round_trip(spark, scratch):
    page = "<p>é\r\nWARC/1.1\r\n\r\n" + "x" * 100
    pages = spark.createDataFrame([(3, "http://a/\r\nb", page), (1, None, page), (2, "u", None), (4, "u", "small"), (5, "u", "small")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k[10:-1]: r.record_type for k, r in rows.items()} == {"1": "response", "2": "response", "3": "revisit", "4": "response", "5": "response"}
    assert bytes(rows["<urn:page:1>"].payload).decode() == page
    assert rows["<urn:page:3>"].refers_to == "<urn:page:1>" and rows["<urn:page:3>"].payload_bytes == len(page.encode())
    revisits = warc.read_archives(spark, f"{scratch}/warc", payload=False).filter("record_type = 'revisit'")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:3>"]


def test_archives_are_compressed_and_plain_ones_read_alike(spark, scratch):
    rng = random.Random(2)
    pages = spark.createDataFrame([(i, f"http://a/{i}", " ".join(words(rng, "en", 900))) for i in range(80)], "page_id long, url string, html string").coalesce(2)
    warc.write_archives(pages, f"{scratch}/packed")
    warc.write_archives(pages, f"{scratch}/plain", compression="none")
    size = lambda name: sum(f.stat().st_size for f in os.scandir(f"{scratch}/{name}"))
    assert size("packed") < size("plain") / 2
    read = lambda name, **options: sorted(tuple(r) for r in warc.read_archives(spark, f"{scratch}/{name}", **options).collect())
    assert len(read("packed")) == 80 and read("packed") == read("plain")
    assert read("packed", payload=False) == read("plain", payload=False)


def test_url_rules_and_trees(spark):
    urls = ["http://Shop.Example.org/es/1", "https://example.org/en/12", "http://x.org", "http://a.com/de/1", None, "nothing", "http://spam.net/?a=1&b=2"]
    urls += [f"http://casino-{i}.test/win/{i * 7919}?a={i}&b={i}" for i in range(40)] + [f"http://news.test/story{i % 10}" for i in range(40)]
    labelled = spark.createDataFrame([(u, int("casino" in u)) for u in urls[7:] if u], "url string, blocked int")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, labelled=labelled).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(6)] == [
        ("shop.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("x.org", "", None),
        ("a.com", "/de/1", "com/de/"), ("", "", None), ("", "", None)]
    assert all(rows[i].verdict == ("block" if "casino" in urls[i] else "allow") for i in range(7, len(urls)))
    assert url_filter.filter_urls(pages.limit(0)).count() == 0
