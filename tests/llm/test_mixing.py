"""The mix of sources against targets worked out by repeated sharing."""

from __future__ import annotations

import random

import pytest

from cobuy.llm import mixing
from cobuy.llm.mixing import mix_sources, repeat_documents


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / total for s in free}
        full |= {s: most * sizes[s] for s in over}
        left = share * sum(sizes.values()) - sum(full.values())


def sample(spark):
    rng = random.Random(8)
    sources = ["web"] * 60 + ["news"] * 25 + ["Books"] * 10 + [None] * 5
    rows = [(i, " w" * rng.randrange(0, 300), source) for i, source in enumerate(sources)]
    rows += [(None, "a b c", "web"), (3, None, "news"), rows[0], rows[0]]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "0 AS size", "0 AS target")


@pytest.mark.parametrize("documents_per_shard", [7, 4000])
def test_sources_meet_their_targets(spark, monkeypatch, documents_per_shard):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SHARD", documents_per_shard)
    rows, docs = sample(spark)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    for source, target in plain_targets(sizes).items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.03)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_empty_and_wordless_tables(spark):
    _, docs = sample(spark)
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(docs.where("text IS NULL")).collect()] == [0]
    assert repeat_documents(docs).columns == docs.columns


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "w " * 100, "web", "x")] * 20 + [(i, "v " * 100, "web", None) for i in range(2, 12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, key string")
    found = repeat_documents(docs)
    assert found.columns == docs.columns
    # One source: its target is 1.5 times its 3,000 words.
    assert 100 * found.count() == pytest.approx(4500, abs=500)
    assert found.where("doc_id = 1").count() == pytest.approx(30, abs=5)
