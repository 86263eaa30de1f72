"""Each corpus operator against a plain computation over small tables."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import (
    benchmark_overlap,
    gru,
    language,
    language_model,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    queries,
    sharding,
    token_counts,
    token_files,
    words,
)

#: Odd texts: none, empty, blank, one word, repeated, control characters, and other scripts.
ODD = [None, "", " \n\t ", "word", "word", "a\x00b \x1f c", "Ünïcödé ß 中文 \U0001f600", "same same same same same same same"]


def sentence(rng: random.Random, n: int) -> str:
    """Made-up prose."""
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with odd texts, clashing extra columns, a repeated id and a NULL id."""
    rng = random.Random(4)
    texts = ODD + [sentence(rng, rng.randrange(1, 200)) for _ in range(60)] + [sentence(rng, 6000)]
    base = sentence(rng, 120).split()
    for i in range(12):  # near copies of one text
        edited = list(base)
        for _ in range(i):
            edited[rng.randrange(len(edited))] = sentence(rng, 1)
        texts.append(" ".join(edited))
    rows = [(i, t, ["en", "fr", None][i % 3], ["big", "big", "big", "small", None][i % 5], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


@pytest.fixture(scope="session")
def odd_ids(spark):
    rows = [(1, "one text of some length", "en", "s"), (1, "another text", "en", None), (None, "one text of some length", None, "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)


SPACED = r"[^\x20\x09-\x0D]+"
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no folder of vocabularies")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_near_duplicates_match_all_pairs(documents, monkeypatch):
    sets = {}
    for r in documents.collect():
        words = re.findall(SPACED, lower(r.text))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:  # ids rise, so a smaller group id spreads until nothing changes
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    # The second takes the way of long lists; in the third, one typical member misses links of others.
    for short_list, typical_members in ((near_duplicates.SHORT_LIST, near_duplicates.TYPICAL_MEMBERS), (3, 32), (3, 1)):
        monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
        monkeypatch.setattr(near_duplicates, "TYPICAL_MEMBERS", typical_members)
        got = {r["doc_id"]: r for r in rows(near_duplicates.near_duplicates(documents))}
        assert {i: r["component_id"] for i, r in got.items()} == group
        assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i) for i, r in got.items())


def test_pairs_are_compared_as_by_plain_sets(spark):
    rng = random.Random(8)
    sets = [set(rng.sample(range(n), rng.randrange(1, n))) for n in (2, 12, 30, 45) for _ in range(12)]
    k = near_duplicates.SKETCH_SIZE
    pairs = [(i, j, sorted(a), sorted(b), sorted(a)[:k], sorted(b)[:k]) for i, a in enumerate(sets) for j, b in enumerate(sets)]
    table = spark.createDataFrame(pairs, "i int, j int, a array<long>, b array<long>, x array<long>, y array<long>")
    linked = table.where(near_duplicates._linked("a", "b", 75)).select("i", "j")
    alike = table.where(near_duplicates._alike("x", "y", 0.35)).select("i", "j")

    def estimate(a, b):
        sample = sorted(a | b)[:k]
        return len(a & b & set(sample)) >= 0.35 * len(sample)

    both = [(i, j, a, b) for i, a in enumerate(sets) for j, b in enumerate(sets)]
    assert {tuple(r) for r in linked.collect()} == {(i, j) for i, j, a, b in both if 100 * len(a & b) >= 75 * len(a | b)}
    assert {tuple(r) for r in alike.collect()} == {(i, j) for i, j, a, b in both if estimate(set(sorted(a)[:k]), set(sorted(b)[:k]))}
    # Full sets are long: a condition that names their common part twice computes it twice.
    assert linked._jdf.queryExecution().analyzed().toString().count("array_intersect") == 1


def test_shingles_are_sorted_and_distinct():
    texts = [None, "", "one", "a a a a a", "b a b a b c", sentence(random.Random(3), 400)]
    (together,) = words.word_slices(pa.array(texts), words.SPACED)
    for text, found in zip(texts, words.distinct_shingles(together, 2), strict=True):
        split = (text or "").split()
        expected = {*zip(split, split[1:])} or {*split}
        assert len(found) == len(expected) and (found[1:] > found[:-1]).all()


def test_benchmark_text_matches_a_plain_search(spark, documents):
    long_text = next(r.text for r in documents.collect() if r.text and len(r.text.split()) > 3000).split()
    items = [(1, " ".join(long_text[100:140])), (2, "Word!"), (3, ""), (4, None), (5, " ".join(long_text[130:150]).upper()), (6, "not there at all")]
    table = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    found = {r["doc_id"]: r for r in rows(benchmark_overlap.find_benchmark_text(documents, table))}
    for r in documents.collect():
        words, hit, met = split(r.text), set(), set()
        for item, text in items:
            parts = split(text)
            n = min(13, len(parts))
            for window in {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if parts else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) == window:
                        hit.update(range(at, at + n))
                        met.add(str(item))
        got = found[r.doc_id]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(met))


@needs_vocabulary
def test_token_counts_match_the_library(documents):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in token_counts.count_tokens(documents, path, limit=100).collect():
        wanted = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (wanted, len(texts[r.doc_id].encode()), wanted > 100)


@needs_vocabulary
def test_vocabularies_agree_on_spaces_and_special_strings():
    rng = random.Random(8)
    parts = [" ", " ", "  ", "\n", "\t ", "a", "The", "'s", "'ll", "!?", "12", "é", "Σ", "\xa0", "\x85", "\x1c", "\U0001f600", "<|endoftext|>"]
    counted = open(os.path.join(VOCABULARIES, "word_bpe_49k.json"), encoding="utf-8").read()
    encoded = open(os.path.join(VOCABULARIES, "byte_bpe_50k.json"), encoding="utf-8").read()
    count, encode = token_counts.TokenCounter(counted), token_files.Encoder(encoded)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert count(text) == len(Tokenizer.from_str(counted).encode(text, add_special_tokens=False).ids) if _ < 20 else True
        assert encode(text) == encode._encode(text)


@needs_vocabulary
def test_texts_encoded_together_have_the_ids_of_the_library():
    """Equal words of many texts are encoded once, also beside texts that need a look of their own."""
    rng = random.Random(9)
    parts = [" ", " ", " ", "  ", "\n", "\t", "a", "The", "'s", "!?", "12", "é", "-", "\xa0", "\x85", "\U0001f600", "<|endoftext|>"]
    texts = ["", " ", "one", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000))]
    vocabulary = open(os.path.join(VOCABULARIES, "byte_bpe_50k.json"), encoding="utf-8").read()
    library, encoder = Tokenizer.from_str(vocabulary), token_files.Encoder(vocabulary)
    wanted = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.encode_all(pa.array(["left out", *texts])[1:])) == wanted
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


@needs_vocabulary
def test_words_that_do_not_recur_take_no_memory():
    """Made-up words of known pieces are forgotten after their batch."""
    encoder = token_files.Encoder(open(os.path.join(VOCABULARIES, "byte_bpe_50k.json"), encoding="utf-8").read())
    batch = lambda k: pa.array([" ".join(f"a{i % 100}b{i // 100 % 100}c{k}" for i in range(10_000))])
    list(encoder.encode_all(batch(0)))
    tracemalloc.start()
    try:
        for k in range(1, 6):
            list(encoder.encode_all(batch(k)))
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


@needs_vocabulary
def test_remembered_pieces_take_little_memory():
    """100,000 made-up pieces, all different, take a tenth of a kilobyte each at most."""
    encoder = token_files.Encoder(open(os.path.join(VOCABULARIES, "byte_bpe_50k.json"), encoding="utf-8").read())
    letters = str.maketrans("0123456789", "qwxzjkvbyp")
    list(encoder.encode_all(pa.array(["a b"])))
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for k in range(10):
            list(encoder.encode_all(pa.array([" ".join(str(i) for i in range(k * 10_000, (k + 1) * 10_000)).translate(letters)])))
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow < 10_000_000
    finally:
        tracemalloc.stop()


@needs_vocabulary
def test_token_files_round_trip(spark, documents, tmp_path):
    path, library = str(tmp_path / "tokens"), Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    token_files.write_token_files(documents, os.path.join(VOCABULARIES, "byte_bpe_50k.json"), path)
    read = token_files.read_token_files(spark, path)
    sums = {r.doc_id: r for r in token_files.with_checksums(read).collect()}
    ids, start = {r.doc_id: r for r in read.collect()}, 0
    for r in documents.orderBy("doc_id").collect():
        wanted = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert (ids[r.doc_id].ids, ids[r.doc_id].start) == (wanted, start)
        assert sums[r.doc_id].ids_crc32 == zlib.crc32(np.array(wanted, "<u4").tobytes())
        start += len(wanted)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)  # two made-up languages with different syllables
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}
    made = [(i, " ".join("".join(rng.choices(sounds[l], k=3)) for _ in range(rng.randrange(2, 40))), l) for i in range(200) for l in [rng.choice("xy") * 2]]
    docs = spark.createDataFrame(made + [(900, None, "xx"), (901, "12 !?", "yy"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert all(got[i].lang_pred == l and 0 <= got[i].score <= 1 for i, _, l in made)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_copies_do_not_crowd_out_other_texts_of_a_language(spark):
    rng = random.Random(3)
    made = [(sentence(rng, 8), "xx") for _ in range(60)]
    docs = spark.createDataFrame(made + made[:6] * 500, "text string, lang string")
    assert language.fit_on(docs, F.lit(True)).landmarks.shape[1] == language.LANDMARKS


def test_scores_match_plain_counts(documents, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD", 200)  # most words take the way of rare ones
    got = {r["doc_id"]: r for r in rows(language_model.score_documents(documents, F.col("doc_id") % 4 != 0))}
    tokens = {r.doc_id: [*re.findall(SPACED, lower(r.text)), None] for r in documents.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 4 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts)
        assert got[i]["base_score"] == pytest.approx(base) and math.isfinite(got[i]["score"])
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ts), sum(t in counts for t in ts), total)


def test_network_trains_on_all_words_of_each_text(documents):
    vocabulary = language_model._vocabulary(language_model._count_words(documents))
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    stretches = rows(language_model._stretches(documents, shared))
    assert sum(len(s["slots"]) // 2 for s in stretches) == vocabulary.train_tokens
    assert {s["turn"] for s in stretches} == set(range(language_model.ROUNDS))


def test_shards_are_even_and_gapless(documents):
    got = rows(sharding.shard_documents(documents, 7))
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == documents.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_whole_documents(documents, tmp_path, monkeypatch):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    dealt = []
    shard = sharding.shard_documents
    monkeypatch.setattr(sharding, "shard_documents", lambda *a, **k: dealt.append(shard(*a, **k)) or dealt[-1])
    got = rows(queries.uniform_shards(documents.sparkSession, str(tmp_path)))
    texts = Counter((r["doc_id"], zlib.crc32((r["text"] or "").encode())) for r in rows(dealt[0]))
    assert texts == Counter((r["doc_id"], r["text_crc32"]) for r in got) and len(got) == documents.count()


def test_shards_keep_columns_of_any_name_and_kind(documents):
    names = ["block", "key", "rank", "cuts", "cut", "row", "_key"]
    odd = documents.select("doc_id", "text", *(F.create_map("doc_id", F.lit(n)).alias(n) for n in names)).where("doc_id IS NOT NULL")
    got = sharding.shard_documents(odd, 5)
    assert got.columns == [*odd.columns, "shard", "slot"]
    assert sorted(r[:-2] for r in map(tuple, got.collect()) if r[1]) == sorted(tuple(r) for r in odd.collect() if r.text)


def test_the_shuffle_is_uniform(spark):
    """Over many seeds each row is in each shard, and at each place of it, about equally often."""
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    shards, places, times = Counter(), Counter(), 40
    for seed in range(times):
        for r in sharding.shard_documents(docs, 3, seed).collect():
            shards[r.doc_id, r.shard] += 1
            places[r.slot] += r.doc_id
    expected = times / 3
    chi_square = sum((shards[i, s] - expected) ** 2 / expected for i in range(12) for s in range(3))
    assert chi_square < 55  # 24 degrees of freedom; one in 3,000 uniform shuffles exceeds it
    assert all(abs(n / (3 * times) - 5.5) < 1.3 for n in places.values())


def test_hypergeometric_counts_have_the_right_mean():
    rng = random.Random(1)
    drawn = [sharding.hypergeometric(rng, 300, 700, 100) for _ in range(4000)]
    assert abs(np.mean(drawn) - 30) < 0.3 and abs(np.var(drawn) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5


def test_mix_uses_every_document_within_the_limit(documents):
    uses = rows(mixing.mix_sources(documents, max_repeats=1.5))
    assert {u["doc_id"] for u in uses} == {r.doc_id for r in documents.collect()}
    assert max(u["epoch"] for u in uses) == 1 and all(0 <= u["mix_at"] <= 1 for u in uses)
    mixed = mixing.mixed_documents(documents, max_repeats=1.5)
    assert mixed.columns == documents.columns and mixed.count() == len(uses)


def test_pseudonyms_keep_formats_and_links(spark):
    """The personal data here is made up for the test."""
    texts = [
        "card 4111 1111 1111 1111, on 2020-02-29.", "again 4111-1111-1111-1111 and 192.168.0.1", "call +1 (286) 555-5136 or a.b@c.example",
        "wrong 4111111111111112, 2020-02-30, 300.1.1.1", None, "", "nothing here",
    ]
    got = [r for r in rows(pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id"))]
    card = re.search(r"card ([\d ]{19}), on (\d{4}-\d\d-\d\d)\.", got[0]["text"])
    assert card and "4111 1111" not in got[0]["text"] and "2020-02-29" not in got[0]["text"]
    assert card[1].replace(" ", "-") in got[1]["text"] and "192.168.0.1" not in got[1]["text"]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or user\d{18}@example\.com", got[2]["text"])
    assert [r["text"] for r in got[3:]] == texts[3:] and got[0]["replaced"] == {"card": 1, "date": 1}


def test_different_values_stay_different(spark):
    """The personal data here is made up for the test."""
    body = lambda i: f"4{i:014d}"
    luhn = lambda d: str(-sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10)
    start = np.datetime64("1900-01-01")
    kinds = {
        "mail": lambda i: f"info@host{i}.example",
        "address": lambda i: f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}",
        "date": lambda i: str(start + i),
        "card": lambda i: body(i) + luhn(body(i)),
        "phone": lambda i: f"555-{i // 10_000:03d}-{i % 10_000:04d}",
    }
    made = [(kind, value(i)) for kind, value in kinds.items() for i in range(10_000)]
    docs = spark.createDataFrame(made, "_new string, text string").repartition(8)
    got = pseudonyms.pseudonymise(docs, "k").groupBy("_new").agg(F.countDistinct("text").alias("n"), F.sum(F.size("replaced")).alias("found"))
    assert {r["_new"]: (r.n, r.found) for r in got.collect()} == dict.fromkeys(kinds, (10_000, 10_000))


def test_numbers_beside_other_digits_are_replaced(spark):
    """The personal data here is made up for the test."""
    card, phone = "4111 1111 1111 1111", "555-123-4567"
    texts = [f"{card} 123", f"{card} 12/27", f"order 1234 {phone}", f"555 123 {card}", f"no 12 {card} 123", f"id 12345 2020-02-29 {phone}", card, "4111111111111111 123"]
    got = rows(pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id"))
    new = got[6]["text"]
    assert new != card and [r["text"] for r in got[:2]] == [f"{new} 123", f"{new} 12/27"]
    assert re.fullmatch(r"order 1234 \d{3}-\d{3}-\d{4}", got[2]["text"]) and phone not in got[2]["text"]
    assert [got[3]["text"], got[4]["text"], got[7]["text"]] == [f"555 123 {new}", f"no 12 {new} 123", new.replace(" ", "") + " 123"]
    assert got[5]["replaced"] == {"date": 1, "phone": 1}


def test_ledger_measures_like_a_plain_count(documents):
    ledger = quality.quality_ledger(documents)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in ledger.collect():
        words = re.findall(SPACED, texts[r.doc_id])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(repeated), sum(map(len, words)))
        assert bool(r.failed & 1) == (len(words) < 10)
    few = next(r for r in quality.ablation(ledger, "base").collect() if r.rule == "few_words")
    assert few.n_failed == ledger.where("n_words < 10").count()


@pytest.mark.parametrize("table", ["odd_ids", "empty"])
def test_odd_and_empty_tables_keep_their_rows(spark, request, table, tmp_path):
    docs = request.getfixturevalue(table)
    items = spark.createDataFrame([(1, "one text of")], "item_id int, text string")
    n = docs.count()
    results = {
        "duplicates": near_duplicates.near_duplicates(docs),
        "benchmark": benchmark_overlap.find_benchmark_text(docs, items),
        "no benchmark": benchmark_overlap.find_benchmark_text(docs, items.limit(0)),
        "languages": language.identify_languages(docs, F.lit(True)),
        "scores": language_model.score_documents(docs, F.lit(True)),
        "shards": sharding.shard_documents(docs, 3),
        "pseudonyms": pseudonyms.pseudonymise(docs, "k"),
        "quality": quality.quality_ledger(docs),
    }
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, n)
    assert mixing.mix_sources(docs, entropy=0.9).count() >= n
    if VOCABULARIES:
        token_files.write_token_files(docs, os.path.join(VOCABULARIES, "byte_bpe_50k.json"), str(tmp_path / "t"))
        assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == n


def test_network_gradients_are_those_of_differences():
    """One step of plain descent from the trained loss, checked against the loss at nearby weights."""
    rng = np.random.default_rng(3)
    slots, first = rng.integers(0, 1088, 60), np.array([0, 25, 60])
    weights = {k: w.astype(float) for k, w in gru.new_weights(np.ones(1088)).items()}
    states = rng.normal(size=(60, gru.STATE))
    grads = {k: np.zeros_like(w) for k, w in weights.items()}
    _, back = gru._outputs(weights, states, slots, grads)
    loss = lambda w, s: -gru._outputs(w, s, slots)[0].sum()
    for name, at in {"class": (3, 5), "class_bias": (7,), "member": (int(slots[0]) // 32, 2, 4), "member_bias": (int(slots[1]) // 32, 9)}.items():
        near = [dict(weights, **{name: weights[name].copy()}) for _ in range(2)]
        near[0][name][at] += 1e-5
        near[1][name][at] -= 1e-5
        assert grads[name][at] == pytest.approx((loss(near[0], states) - loss(near[1], states)) / 2e-5, abs=1e-5)
    moved = np.zeros_like(states)
    moved[4, 6] = 1e-5
    assert back[4, 6] == pytest.approx((loss(weights, states + moved) - loss(weights, states - moved)) / 2e-5, abs=1e-5)


def test_network_probabilities_sum_to_one():
    weights = gru.new_weights(np.arange(1088.0))
    states = np.repeat(np.random.default_rng(4).normal(size=(1, gru.STATE)), 1088, 0).astype(np.float32)
    assert np.exp(gru._outputs(weights, states, np.arange(1088))[0]).sum() == pytest.approx(1, abs=1e-4)


def test_a_long_text_takes_few_looks_at_the_outputs(monkeypatch):
    """Its windows hold one lane each; together they give what a plain walk through the text gives."""
    rng = np.random.default_rng(6)
    weights, slots, end = gru.new_weights(np.arange(1088.0)), rng.integers(0, 1088, 2000), 7
    state, states = np.zeros(gru.STATE), []
    for before in [end, *slots[:-1]]:
        read, carried = (x.reshape(3, -1) for x in (weights["read"][before] + weights["gates"], state @ weights["carry"]))
        reset, keep = 1 / (1 + np.exp(-read[:2] - carried[:2]))
        state = keep * state + (1 - keep) * np.tanh(read[2] + reset * carried[2])
        states.append(state)
    outputs, looks = gru._outputs, []
    wanted = outputs(weights, np.array(states), slots)[0].sum()
    monkeypatch.setattr(gru, "_outputs", lambda *a: looks.append(1) or outputs(*a))
    assert gru.log_likelihoods(weights, slots, np.array([0, 2000]), end) == pytest.approx([wanted], rel=1e-5)
    assert len(looks) == 1


def test_words_are_found_among_those_with_the_same_first_bits():
    hashes = np.array([5, 2**64 - 2, 3, 2**63, 4, 2**63 + 9], np.uint64)
    vocabulary = language_model.Vocabulary(hashes, np.arange(6, 0, -1), 21, 6, np.ones(language_model.ENDINGS))
    asked = np.append(hashes, np.array([0, 6, 2**63 + 1, 2**64 - 1], np.uint64))
    place, slots = vocabulary.look_up(asked, np.zeros(10, np.int16))
    assert place.tolist() == [0, 1, 2, 3, 4, 5, -1, -1, -1, -1]
    assert slots.tolist() == [0, 1, 2, 3, 4, 5, *[language_model.FREQUENT] * 4]


def test_measures_and_verdicts_of_the_ledger(spark):
    """Symbols, repeated lines and the policies against a plain count."""
    rng = random.Random(12)
    lines = ["one two three", "one two three", "#tag $5 & <b>", "", " \t", "UPPER CASE WORDS", "a" * 90]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(200)] + [sentence(rng, 30)]
    ledger = quality.quality_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for r in ledger.select("*", quality.kept_by("base").alias("base"), quality.kept_by("v2").alias("v2")).collect():
        text = texts[r.doc_id]
        worded = [line for line in text.split("\n") if re.search(SPACED, line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(worded) - len(set(worded)))
        assert r.base == (r.n_words >= 10 and 100 * r.n_repeat_words <= 20 * r.n_words)
        strict = 10 * r.n_symbols <= r.n_words and 10 * r.n_dup_lines <= 3 * len(worded) and r.word_chars <= 20 * r.n_words
        assert r.v2 == (r.base and strict and 10 * len(re.findall("[A-Z]", text)) <= 4 * r.word_chars)


def test_mix_weights_follow_one_exponent(spark):
    sizes = {"big": 4000, "mid": 900, "small": 100}
    totals = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, n_tokens long")
    for wanted in ({"max_repeats": 3.0}, {"entropy": 0.9}):
        rows = {r.source: r for r in mixing.source_weights(totals, **wanted).collect()}
        power = {s: n ** rows["big"].exponent for s, n in sizes.items()}
        shares = {s: p / sum(power.values()) for s, p in power.items()}
        assert all(rows[s].weight == pytest.approx(shares[s]) for s in sizes)
        if "entropy" in wanted:
            assert -sum(w * math.log(w) for w in shares.values()) / math.log(3) == pytest.approx(0.9, abs=1e-4)
        else:
            assert rows["small"].repeats == pytest.approx(3, abs=1e-4) and rows["big"].repeats == 1
