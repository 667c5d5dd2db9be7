"""Operators on documents, against plain Python over small made-up rows: null
and empty texts, repeated rows, null ids, clashing columns and empty tables."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from healthlens.llm import language_model
from healthlens.llm.decontaminate import find_test_passages
from healthlens.llm.quality import fit_quality, quality_score
from healthlens.llm.simhash import near_duplicates
from healthlens.llm.source_mix import mix_sources
from healthlens.llm.token_counts import token_count
from healthlens.llm.word_contexts import CONTEXTS, Vocabulary, WordMixer

SCHEMA = "doc_id long, text string, source string, n_words string, size string"


def _texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(60)]
    near = texts[5].split()
    near[3:4] = ["other"]
    return [None, "", " \t\n", "One", texts[7].upper(), " ".join(near), "x" * 300_000, *texts, texts[7], texts[7]]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, ["a", "b", None, "ß"][i % 4], "taken", "taken") for i, t in enumerate(_texts())]
    return [*made, made[9], (None, made[9][1], "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_against_all_pairs(docs, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _low(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    want = Counter((r[0], p, names[g]) for r, p, g in zip(rows, prints, group))
    got = Counter((r[0], r[1] % (1 << 64), r[2]) for r in near_duplicates(docs).collect())
    assert got == want


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = [t for t in _texts()[7:] if len(t.split()) > 20][:5]
    rows = [(1, a), (None, a), (None, b), (2, c), (2, d), (2, a), (None, e), (None, e), (3, c), (3, c)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (2, c), (2, d), (None, e)])


@pytest.mark.parametrize("pass_bytes", [1 << 20, 150])
def test_passages_against_every_window(spark, docs, rows, pass_bytes):
    texts = _texts()
    items = [(1, texts[12]), (2, texts[12]), (3, "ONE"), (4, None), (5, "?!"), (None, texts[20]), (6, texts[30] + " end")]
    found = find_test_passages(docs, spark.createDataFrame(items, "item_id long, text string"), pass_bytes=pass_bytes)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for i, t in items:
        w = re.findall(pattern, _low(t))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    want = Counter()
    for r in rows:
        w, hit, ids = re.findall(pattern, _low(r[1])), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        want[r[0], len(w), len(hit), tuple(sorted(str(i) for i in ids if i is not None))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()) == want
    assert all(r.n_hit == sum(x.last - x.first + 1 for x in r.runs) for r in found.collect())


def test_mix_comes_near_its_targets(spark, docs, rows):
    many = [(i, "word " * (1 + i % 7), "abc"[min(i % 9, 2)], None, None) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(many, SCHEMA)).cache()
    sources = mixed.groupBy("source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(s.target for s in sources) == pytest.approx(1.5 * sum(s.source_size for s in sources))
    assert all(abs(s.taken - s.target) <= 7 and s.most <= 2 and s.target <= 2 * s.source_size + 1e-6 for s in sources)
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(spark.createDataFrame(many, SCHEMA)).collect(), key=str)
    mixed.unpersist()
    # Longer documents are likelier to be taken, so the odds move the sample.
    half = mix_sources(spark.createDataFrame([(i, "word " * (20 if i % 2 else 2000), "a", None, None) for i in range(2000)], SCHEMA), share=0.5).where("copies > 0")
    long, short = (half.where(f"doc_id % 2 = {odd}").count() for odd in (0, 1))
    assert 1.2 * short < long
    odd = mix_sources(docs).collect()
    assert len(odd) == len(rows) and {r.size for r in odd if r.text is None} == {0}


def test_token_counts_equal_whole_encodings(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        whole = tokenizers.Tokenizer.from_file(path)
        got = docs.where("doc_id <> 6").select("text", token_count(F.col("text"), path).alias("n")).collect()
        assert all(r.n == len(whole.encode(r.text or "", add_special_tokens=False)) for r in got)


def test_quality_on_held_out_rows(spark):
    draw = random.Random(5)
    good = ["".join(draw.choices("abcde", k=4)) for _ in range(400)]
    # Made-up junk: words with stray signs.
    made = [(i, " ".join(w + ("" if i % 2 else draw.choice(["!!", "%%%"])) for w in draw.choices(good, k=40))) for i in range(400)]
    docs = spark.createDataFrame([*made, (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(7, 0), (None, 1), (8, None)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs, labels)).alias("score")).collect()
    held = [r for r in scored if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum((r.score > 0.5) == (r.doc_id % 2 == 1) for r in held) >= 98
    assert all(0 <= r.score <= 1 for r in scored)
    assert docs.select(quality_score(F.col("text"), fit_quality(docs, labels.limit(0))).alias("s")).distinct().collect()[0].s == 0.5


def test_language_model_counts_and_probabilities(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 200)  # so that rare words take the join
    learned = docs.where("doc_id % 3 > 0")
    got = language_model.score(docs, language_model.train(learned)).collect()
    tokens = lambda t: [*_low(t).encode().split(), b"\n"]
    counts = Counter(w for r in rows if r[0] and r[0] % 3 for w in tokens(r[1]))
    total = sum(counts.values()) + len(counts) + 1
    want = sorted((str(r[0]), len(t := tokens(r[1])), sum(counts[w] > 0 for w in t), round(sum(math.log10((counts[w] + 1) / total) for w in t), 6)) for r in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in got)


def test_language_model_knows_which_words_follow(spark):
    draw = random.Random(4)
    follow = {w: draw.sample(range(60), 3) for w in range(60)}

    def text():
        word, out = draw.randrange(60), []
        for _ in range(60):
            out.append(f"w{word:02d}")
            word = draw.choice(follow[word])
        return out

    made = [text() for _ in range(3000)]
    held = made[:200]
    mixed = [draw.sample(t, len(t)) for t in held]
    new = [(i, " ".join(t), None) for i, t in enumerate([*held, *mixed])]
    learned = spark.createDataFrame([(i, " ".join(t), None) for i, t in enumerate(made[200:])], "doc_id long, text string, word string")
    scores = {r.doc_id: r for r in language_model.score(spark.createDataFrame(new, learned.schema), language_model.train(learned)).collect()}
    assert all(scores[i].score > scores[i + 200].score for i in range(200))
    assert sum(scores[i].score for i in range(200)) > 0.6 * sum(scores[i].base_score for i in range(200))


def test_word_codes_share_out_all_probability():
    n = [1, 500, 3, 70_000, 2, 2, 9]
    words = Vocabulary.of(np.arange(7), np.array(n), 4)
    mixer = WordMixer(words, 20).restore(np.zeros(0, int), np.zeros((0, 2)))
    places = np.arange(8)
    found = 10 ** mixer.log10(places, np.zeros((CONTEXTS, 8), np.uint32))
    assert found.sum() == pytest.approx(1, abs=0.02)
    assert found[3] == pytest.approx(70_000 / sum([*n, 4]), abs=0.02)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert find_test_passages(none, items).count() == 0 and find_test_passages(docs, items).where("n_hit > 0").count() == 0
    assert mix_sources(none).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0


def test_language_model_learns_from_every_stretch_of_text():
    words = np.arange(50)
    vocabulary = Vocabulary.of(words, np.full(50, 200), 1)
    mixer = WordMixer(vocabulary, 10)
    places = np.tile(words, 200)
    mixer.learn(places, np.zeros((2, len(places)), np.uint32))
    assert mixer.met.sum() == mixer.refined.sum() == vocabulary.length[places].sum()
    counted = mixer.ways.sum()
    slots, pairs = mixer.learned()
    assert pairs[slots < len(mixer.ways) // 2].sum() == counted
