"""Language, quality and probability models on texts that they have not seen.

All texts and languages here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobuy.llm.language_mixture import identify_languages, learn_languages
from cobuy.llm.quality_score import fit_model, labelled_sample, score_quality
from cobuy.llm.suffix_tree_lm import score_texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ent", "ung", "ber"], "cc": ["ão", "çe", "nh", "ié"]}


def text_in(lang, rng, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    train = [(text_in(lang, rng), lang) for lang in SYLLABLES for _ in range(10)] + [("x", None), (None, "aa")]
    model = learn_languages(spark.createDataFrame(train, "text string, lang string"))
    texts = {lang: text_in(lang, rng) for lang in SYLLABLES}
    texts |= {"both": text_in("aa", rng, 60) + " " + text_in("bb", rng, 40), "null": None, "empty": "", "digits": "12 34 — 56"}
    docs = spark.createDataFrame(list(texts.items()), "score string, text string").withColumn("languages", F.lit(1))
    found = {r.row.score: r for r in identify_languages(docs, model).collect()}
    assert {k: found[k].lang_pred for k in texts} == {"aa": "aa", "bb": "bb", "cc": "cc", "both": "aa", "null": "und", "empty": "und", "digits": "und"}
    assert set(found["both"].languages) == {"aa", "bb"} and found["both"].score == pytest.approx(0.6, abs=0.05)
    assert set(found["cc"].languages) == {"cc"} and found["null"].score == 0
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, text_in("aa" if i % 2 else "bb", rng, 150), i % 2) for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(200, None), (201, ""), (None, "a")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 80] + [(None, 1), (500, None)], "doc_id bigint, quality int")
    found = {r.row.doc_id: r.score for r in score_quality(docs, fit_model(*labelled_sample(docs, labels))).collect()}
    assert all(0 <= score <= 1 for score in found.values()) and len(found) == 123
    assert all((found[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 80)
    assert fit_model([], np.array([])).score([b"any"])[0] == pytest.approx(0.5)


def test_quality_scores_follow_the_share_of_good_labels():
    rng = random.Random(4)
    labels = np.arange(200) % 2
    # A fifth of the texts of each label reads like the other.
    texts = [text_in("aa" if q ^ (rng.random() < 0.2) else "bb", rng, 40).encode() for q in labels]
    for share in (0.1, 0.5, 0.9):
        model = fit_model(texts, labels, share)
        scores, weights = model.score(texts), np.where(labels, share, 1 - share)
        assert np.average(scores, weights=weights) == pytest.approx(share, abs=0.05)
        assert model.score([b""])[0] == share


def test_probabilities_of_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["The cat sat.", "a dog ran!", "é b"]) for _ in range(30))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "never seen"), (43, "cat CAT"), (None, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS block")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect()}

    def tokens(text):
        return [*(text or "").lower().split(), None]

    counts = Counter(t for i, text in rows if i is not None and i % 4 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for i, text in rows:
        own, row = tokens(text), found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert row.score < 0
    held_out = [found[i] for i in range(0, 40, 4)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_unseen_words_share_their_probability(spark):
    rng = random.Random(5)
    rows = [(i, text_in("aa", rng)) for i in range(60)] + [(60, "kalomika")]
    rows += [(100, text_in("aa", rng)), (101, text_in("bb", rng)), (102, "kalomika"), (103, "kalomikq"), (104, "x" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert found[101].n_known == 1 and found[101].score / 61 < found[100].score / 61 - 2
    assert found[103].score < found[102].score - 1
    assert math.isfinite(found[104].score) and found[104].score < found[103].score
    assert found[103].unseen_score < 0 == found[102].unseen_score


def test_rare_phrases_are_contexts_in_any_split(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [rng.choices(words, k=500) for _ in range(60)]
    for i in range(0, 60, 3):
        texts[i][100:103] = ["w7", "w8", "w9"]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)] + [(100, "w7 w8 w9"), (101, "w7 w8 w10")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [
        {r.doc_id: r.score for r in score_texts(docs.repartition(n), F.col("doc_id") < 100).collect()} for n in (1, 7)
    ]
    assert found[0] == pytest.approx(found[1])
    assert found[0][100] > found[0][101] + 1
