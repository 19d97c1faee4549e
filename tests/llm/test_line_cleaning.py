"""Text measures and line rules against a plain count over each text."""

from __future__ import annotations

import random
import re
from collections import Counter

from cobuy.llm.line_cleaning import clean_lines, kept_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n\x0b", "one", "a b c", "a b c a b c", "x x x x", "é ñ #*|\n\nb\nb\n b\r\n"]
    texts += [rng.choice(" \n").join(rng.choices(["a", "b", "cc", "#d", "é"], k=rng.choice([5, 40, 300]))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "words bigint, text string").selectExpr("*", "1 AS measures", "2 AS row")
    found = {r.row.words: tuple(r.measures) for r in clean_lines(docs).collect()}
    assert found == {i: plain_measures(text) for i, text in enumerate(texts)}
    assert clean_lines(docs.limit(0)).count() == 0


def test_long_texts_have_no_false_repeats(spark):
    # The hashes of the two windows that end in "a b" agree in 46 bits.
    words = ["13719216", "a", "b", *(f"w{i}" for i in range(70_000)), "24050815", "a", "b"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    assert clean_lines(docs).select("measures.n_repeat_words").first()[0] == 0


def test_failing_lines_go_and_bad_documents_are_rejected(spark):
    sentence = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Contact"
    rows = [(1, f"{menu}\n{sentence}\nAll rights reserved"), (2, sentence), (3, "too short"), (4, "same old line " * 40), (5, None)]
    rows.append((6, "\n".join([sentence, *[f"item{i} | page{i} | part{i}" for i in range(40)]])))
    kept = {r.row.doc_id: r.clean_text for r in kept_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {1: sentence, 2: sentence}
