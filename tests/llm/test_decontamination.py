"""Benchmark passages against a plain search over word lists."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cobuy.llm import decontamination
from cobuy.llm.decontamination import find_passages, remove_passages
from cobuy.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        parts = words(phrase)
        for start in range(max(len(parts) - window, 0) + 1 if parts else 0):
            wanted = parts[start : start + window]
            for i in range(len(own) - len(wanted) + 1):
                if own[i : i + len(wanted)] == wanted:
                    hit.update(range(i, i + len(wanted)))
                    found.add(item)
    return len(own), sorted(hit), sorted(x for x in found if x is not None)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.concatenate([rng.integers(1, 4, 300), [0]])
    index = FmIndex(text)
    phrases = [rng.integers(1, 5, size).tolist() for size in (1, 2, 3, 4) for _ in range(20)]
    table = np.array([[0] * (4 - len(p)) + p for p in phrases])
    low, high = index.find(table, np.array([len(p) for p in phrases]))
    for phrase, a, b in zip(phrases, low, high, strict=True):
        expected = [i for i in range(300) if text[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.positions(np.arange(a, b)).tolist()) == expected


@pytest.mark.parametrize("block_chars", [4 << 20, 100])
def test_passages_match_a_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_CHARS", block_chars)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma", "d3", "é", "ñu", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 6, 9])))) for i in range(12)]
    items += [(12, None), (13, " .,; "), (None, "the the the the"), (3, items[0][1])]
    texts = ["", None, "...", *(t for _, t in items if t)]
    texts += [", ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 400]))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumnRenamed("doc_id", "passages")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for r in find_passages(docs, benchmark, window=5).collect():
        n_words, hit, found = plain_search(r.text, items, 5)
        assert r.passages.n_words == n_words
        assert [i for s in r.passages.spans for i in range(s.start, s.end)] == hit
        assert r.passages["items"] == found


def test_removing_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "Keep this: ONE two, three four! And this."), (2, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id bigint, text string")
    cleaned = remove_passages(find_passages(docs, benchmark, window=4))
    assert {r.row.doc_id: r.text for r in cleaned.collect()} == {1: "Keep this: ! And this.", 2: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(docs.limit(0), benchmark).count() == 0
    assert find_passages(docs, benchmark).first().passages.spans == []
