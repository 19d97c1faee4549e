"""Token alignment against a plain search over byte ranges; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cobuy.llm import token_alignment
from cobuy.llm.token_alignment import align_tokenizers, byte_of_character

TEXTS = {
    1: "Hello world, it's a test of tokenization.",
    2: "Grüße aus Köln – 東京 🙂 <|endoftext|> <s> 12345",
    3: "  two  spaces\n\n\tand tabs   ",
    4: None,
    5: "",
    6: "a▁b",
    7: "x",
    8: "Hello world, it's a test of tokenization.",
    9: "\u0000\u007f ﬁ ｆｕｌｌ é é",
    None: "no id",
    10: "un" * 3000 + " " * 3000 + "antidisestablishmentarianism " * 500,
}
SCHEMA = "doc_id bigint, text string, pairs int, uses string"


def byte_ranges(tokens):
    end, found = 0, []
    for token_id, data in tokens:
        found.append((token_id, end, end + len(data)))
        end += len(data)
    return found


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte, links, result = byte_of_character(), {}, {}
    for doc, text in texts.items():
        a = [(i, bytes(byte[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        if not text or {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
            result[doc] = (0, 0, 0, 0, "")
            links[doc] = []
            continue
        a, b = byte_ranges(a), byte_ranges(b)
        links[doc], low = [], 0
        for i, start, end in a:
            while b[low][2] <= start:
                low += 1
            k = low
            while k < len(b) and b[k][1] < end:
                links[doc].append((i, b[k][0]))
                k += 1
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)) if len(a) < 1000 else "")
            start = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if len(a) < 1000 else None
        result[doc] = (len(a), len(b), len(cuts), len(links[doc]), digest)
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = {}
    for (a_id, _), n in counts.items():
        most[a_id] = max(most.get(a_id, 0), n)
    return {d: (*result[d], sum(counts[p] == most[p[0]] for p in links[d]), sum(counts[p] for p in links[d])) for d in texts}


@pytest.mark.parametrize("pairs_per_pass", [token_alignment.PAIRS_PER_PASS, 40])
def test_equals_plain_search(spark, monkeypatch, pairs_per_pass):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", pairs_per_pass)
    rng = random.Random(3)
    texts = TEXTS | {100 + i: "".join(rng.choices("aeéßn'st .,\n1世🙂T", k=rng.randint(1, 80))) for i in range(60)}
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in align_tokenizers(docs).collect()}
    for doc, values in plain_alignment(texts).items():
        r = found[doc]
        digest = r.groups_sha256 if values[4] is None else values[4]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) == (*values[:4], digest, *values[5:])


def test_without_documents_or_tokens(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, None, 1, "x"), (1, "", 1, "x")]
    assert [tuple(r)[1:5] for r in align_tokenizers(spark.createDataFrame(rows, SCHEMA)).collect()] == [(0, 0, 0, 0)] * 2
