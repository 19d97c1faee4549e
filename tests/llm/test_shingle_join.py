"""Near-duplicate groups against comparing every pair of small documents."""

from __future__ import annotations

import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from cobuy.llm import shingle_join
from cobuy.llm.shingle_join import linked_matrix, most_common, near_duplicates, shared_counts, without_near_duplicates
from cobuy.llm.tables import WorkTables


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def linked(a, b, similarity):
    return bool(a and b) and len(a & b) >= similarity * len(a | b)


def groups(rows, size, similarity):
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if linked(sets[i], sets[j], similarity) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [(rows[i][0], len(sets[i]), min(r[0] for r, x in zip(rows, label, strict=True) if x == label[i])) for i in range(len(rows))]


def sample_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    line = " ".join(rng.choices(words, k=12))
    texts = ["", None, "one", "one two", " \t\n", "One  TWO"]
    for size in (8, 20, 60, 200):
        for _ in range(6):
            base = rng.choices(words, k=size)
            texts.append(line + "\n" + " ".join(base))
            for edits in (0, 1, 2, 5):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(line + "\n" + " ".join(copy))
    return [(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("size", "similarity"), [(3, "0.9"), (5, "0.8")])
def test_groups_match_all_pairs(spark, size, similarity):
    rows = sample_rows()
    docs = spark.createDataFrame(rows + rows[-2:], "doc_id bigint, text string").selectExpr("*", "1 AS component")
    found = near_duplicates(docs, size, similarity).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(groups(rows + rows[-2:], size, Fraction(similarity)))


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j k l m n o p"
    rows = [(3, text), (1, text), (1, text), (2, text + " q"), (4, "quite another text than the one before it"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == [1, 4, 5]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_block_comparison_matches_sets():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 63, 40).astype(np.uint64) * np.uint64(2)) for _ in range(5)]
    sets += [np.unique(np.concatenate([s[: rng.integers(30, 40)], sets[0][:2]])) for s in sets for _ in range(9)]
    found = linked_matrix(sets, sets, Fraction("0.8"))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert found[i, j] == linked(set(a.tolist()), set(b.tolist()), Fraction("0.8"))


def test_list_of_common_shingles_is_bounded(spark):
    counted = spark.range(30).selectExpr("id AS shingle", "20000 + id AS n")
    assert {r.shingle for r in most_common(counted, 10).collect()} == set(range(20, 30))
    assert most_common(counted, 30).count() == 30 and most_common(counted.limit(0), 10).count() == 0
    assert {r.shingle for r in most_common(counted.selectExpr("shingle", "shingle AS n"), 10).collect()} == set(range(20, 30))


def test_only_texts_that_may_link_get_shingle_sets(spark, monkeypatch):
    stored, write = {}, WorkTables.write

    def counted(self, df, name):
        table = write(self, df, name)
        stored[name] = table.count()
        return table

    monkeypatch.setattr(WorkTables, "write", counted)
    # Five different texts that share their first words, and one near copy.
    texts = ["one line that all of them share " + " ".join(f"w{i}x{j}" for j in range(60)) for i in range(5)]
    rows = list(enumerate([*texts, texts[0] + " end"]))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, "0.9")
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 0}
    assert stored["shingle_sets"] == 2


def test_members_of_a_large_key_are_compared_with_each_other(spark):
    rng = random.Random(3)
    line = "one line that all of them share"
    texts = []
    for i in range(30):
        words = [f"w{i}x{j}" for j in range(60)]
        texts.append(f"{line} {' '.join(words)}")
        if i % 3 == 0:
            words[rng.randrange(60)] = "other"
            texts.append(f"{line} {' '.join(words)}")
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, "0.9")
    found = found.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(groups(rows, 3, Fraction("0.9")))


def test_counting_shared_shingles_needs_little_memory():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.choice(20_000, 3000, replace=False)).astype(np.uint64) for _ in range(200)]
    tracemalloc.start()
    found = shared_counts(sets, sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[3, 7] == len(np.intersect1d(sets[3], sets[7])) and found[5, 5] == 3000
    assert peak < 60_000_000


def test_common_shingles_are_counted_across_texts_of_any_length(monkeypatch):
    monkeypatch.setattr(shingle_join, "SHINGLES_AT_ONCE", 8)
    texts = ["a b c", "b c d", " ".join(map(str, range(20))), "1 2 x", "c d", "d c d"]
    counted = shingle_join._common_shingles(2)(iter([pa.record_batch({"text": texts})]))
    assert [sorted(batch.column("n").to_pylist()) for batch in counted] == [[2], [], [2]]
