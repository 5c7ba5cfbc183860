"""Language models and classifiers: exact sums, brute-force counts and held-out accuracy."""

from __future__ import annotations

import collections
import random
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cograph.llm import katz, language_id, toxicity
from cograph.llm.quality import ORDER, WIDTH, judge_quality, kneser_ney, text_measures


def test_kneser_ney_adds_up_to_one():
    rng = np.random.default_rng(0)
    grams, n = np.unique(rng.zipf(1.3, 20_000) % (1 << WIDTH * (ORDER + 1)), return_counts=True)
    model = kneser_ney(grams, n)
    every = np.arange(1 << WIDTH, dtype=np.uint32)
    for context in (0, int(grams[5]) >> WIDTH, 12345):
        bits = model.bits(np.uint32(context) << np.uint32(WIDTH) | every)
        assert np.exp2(-bits.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def brute_measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = collections.Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if seen[w[i], w[i + 1], w[i + 2]] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_scores_do_not_depend_on_neighbouring_texts():
    texts = [b"in", b"", b"und der Rest", "çà et là".encode(), b"in", b"\n\n"]
    grams, n = np.unique(np.random.default_rng(1).zipf(1.3, 20_000) % (1 << WIDTH * (ORDER + 1)), return_counts=True)
    model = kneser_ney(grams, n)
    together = text_measures(texts, model)
    for i, text in enumerate(texts):
        assert text_measures([text], model).iloc[0].to_dict() == together.iloc[i].to_dict()
    keys, n = np.unique(np.frombuffer(b"in the and of und der die et la le" * 9, np.uint8), return_counts=True)
    trees = language_id.grow_trees(pd.DataFrame({"lang": ["x", "y"] * len(keys), "recent": np.repeat(keys, 2), "n": np.repeat(n, 2)}))
    assert (trees.code_lengths(texts) == np.concatenate([trees.code_lengths([t]) for t in texts])).all()


def test_quality_measures_and_verdict(documents):
    rng = random.Random(5)
    prose = [" ".join(rng.choices("the cat sat on a mat and then it ran off to see some birds in old trees".split(), k=80)) for _ in range(30)]
    prose = [re.sub("(\\w+ \\w+)", lambda m: m[0] + str(rng.choice("abcdefgh")), p) for p in prose]
    rows = [(i, p, "en") for i, p in enumerate(prose)] + [
        (50, None, "en"), (51, "", None), (52, "same line here\nsame line here\n \n |é#", "en"), (53, "spam " * 90, "en"), (53, "spam " * 90, "en")]
    docs = documents(*rows)
    got = judge_quality(docs).collect()
    assert len(got) == len(rows)
    texts = dict((r[0], r[1]) for r in rows)
    for r in got:
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute_measures(texts[r.doc_id])
        assert q.base_failed == (q.n_words < 50 or 2 * q.n_repeat_words > q.n_words)
        assert q.kept != q.base_failed
    assert judge_quality(docs.limit(0)).count() == 0


def test_copies_do_not_narrow_the_band_of_a_language(documents):
    rng = random.Random(6)
    syllables = [a + b for a in "bcdfglmnprst" for b in "aeiou"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(1500)]
    def prose():
        return rng.choices(vocabulary, k=250)
    copied, rows = prose(), []
    for i in range(160):
        near = list(copied)
        if i % 2:
            near[rng.randrange(250)] = rng.choice(vocabulary)
        rows.append((i, " ".join(near), "es"))
    rows += [(i, " ".join(prose()), "es") for i in range(200, 240)]
    rejected = {r.doc_id for r in judge_quality(documents(*rows)).where("not quality.kept").collect()}
    assert not rejected


def test_katz_contexts_add_up_to_one(spark):
    texts = [(1, "a b a b c a b d e f a a b"), (2, "A c b a g h"), (3, None), (4, "")]
    model = katz.train(katz.text_ngrams(spark.createDataFrame(texts, "id long, text string"), 3), 3)
    for start in ("a b", "c b", "never heard"):
        rows = [(i, f"{start} {w}") for i, w in enumerate([*"abcdefgh", "unknown"])] + [(99, start)]
        grams = katz.text_ngrams(spark.createDataFrame(rows, "id long, text string"), 3)
        context = grams.where(f"id = 99 and g1 = {int(katz.TEXT_END)}").first().c3
        after = katz.score(grams.where(grams.c3 == context), model).collect()
        assert len(after) == 10
        assert sum(10**r.score for r in after) == pytest.approx(1)


def test_katz_beats_single_words_on_unseen_text(spark):
    rng = random.Random(1)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 200}" for k in range(4)] for i in range(200)}
    def text():
        w, out = "w1", []
        for _ in range(100):
            out.append(w)
            w = rng.choice(follow[w])
        return " ".join(out)
    rows = [(i, text()) for i in range(60)] + [(60, None)]
    grams = katz.text_ngrams(spark.createDataFrame(rows, "id long, text string"))
    got = katz.score(grams, katz.train(grams.where("id < 50"))).where("id >= 50").collect()
    assert len(got) == 11
    assert all(r.score > r.base_score for r in got if r.id < 60)
    assert [r.n_tokens for r in got if r.id == 60] == [1]


def test_katz_leaves_no_tables_of_ngrams(spark, documents, tmp_path):
    rng = random.Random(8)
    rows = [(i, " ".join(str(rng.randrange(3000)) for _ in range(400))) for i in range(300)] + [(300, None)]
    docs = documents(*rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    def stored():
        return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())
    before = stored()
    got = {r.doc_id: r for r in katz.documents_katz_scores(spark, str(tmp_path)).collect()}
    written = stored() - before
    assert written < sum(len(text or "") for _, text in rows) / 4
    grams = katz.text_ngrams(docs.select(docs.doc_id.alias("id"), "text"))
    model = katz.train(grams.where("crc32(string(id)) % 7 <> 2"))
    again = katz.score(grams, model).collect()
    assert len(again) == len(got) == 301
    assert all(r.score == pytest.approx(got[r.id].score) and r.n_known == got[r.id].n_known for r in again)


def test_language_of_unseen_texts(documents):
    rng = random.Random(2)
    parts = {"en": "the and ing tion wh er on".split(), "fr": "eau eux ê le qui que oi".split(), "de": "ein ich ung ü sch der".split()}
    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))
    learned = documents(*[(i, text(x), x) for i, x in enumerate(["en", "fr", "de"] * 20)], (90, None, "en"), (91, "no language", None))
    trees = language_id.train(learned)
    assert trees.languages == ["de", "en", "fr"]
    asked = [(i, text(x), x) for i, x in enumerate(["en", "fr", "de"] * 5)] + [(50, None, "und"), (51, "123 !", "und"), (52, "", "und")]
    got = language_id.identify_language(documents(*asked), trees).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got) and len(got) == len(asked)
    nothing = language_id.train(learned.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(documents(*asked), nothing).collect()} == {"und"}


def test_many_languages_and_long_texts(documents):
    rng = random.Random(7)
    parts = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)] for i in range(70)}
    def text(lang, size=60):
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(size))
    learned = [(i, text(x), x) for i, x in enumerate(parts)] + [(100, text("l00", 70_000), "long")]
    trees = language_id.train(documents(*learned[1:]))
    assert trees.languages == sorted([*parts, "long"])[1:]
    asked = [(i, text(x), "long" if x == "l00" else x) for i, x in enumerate(parts)]
    assert all(r.lang_pred == r.lang for r in language_id.identify_language(documents(*asked), trees).collect())


def test_toxic_pairs_of_terms(spark, documents):
    # Made-up data: either word alone is harmless, both together are what the label marks.
    rng = random.Random(4)
    def text(*extra):
        return " ".join(rng.sample([f"w{rng.randint(0, 300)}" for _ in range(20)] + list(extra), 20 + len(extra)))
    kinds = [(("rude", "group"), 1), (("rude",), 0), (("group",), 0), ((), 0)]
    rows = [(i, text(*kinds[i % 4][0]), kinds[i % 4][1]) for i in range(800)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(None, 1), (5000, 0)], "doc_id long, toxic int")
    model = toxicity.train(documents(*[(i, t) for i, t, _ in rows]), labels)
    got = toxicity.score_toxicity(documents(*[(i, t) for i, t, _ in rows[600:]], (900, None), (901, "")), model).collect()
    right = [(r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in got if r.doc_id < 800]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 202
    without = toxicity.train(documents((1, "x")), labels.limit(0))
    assert toxicity.score_toxicity(documents((1, None)), without).first().score < 0.01
