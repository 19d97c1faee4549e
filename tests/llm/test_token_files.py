"""Token files read back and compared with direct encoding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cobuy.llm.token_files import WordEncoder, read_token_files, token_file_index, write_token_files
from cobuy.llm.words import text_groups


def test_files_hold_every_text_in_order(spark, tmp_path):
    texts = ["", None, "One two  three.", "\n tab\tand\nline ", "naïve café 漢字 😀", "x" * 5000, "again again " * 900, "a <|EndOfText|> b <|endoftext|> c A"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").selectExpr("*", "1 AS position")
    write_token_files(docs.repartition(3), str(tmp_path / "tokens"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for i in reversed(range(len(texts))):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected.append((9 - i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    tokens = read_token_files(spark, str(tmp_path / "tokens"))
    assert sorted(map(tuple, token_file_index(tokens).collect())) == expected


def test_words_and_marks_give_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    parts = ["a", "B", "the", "Don't", "'s", "'", "<|endoftext|>", "<|EndOfText|>", "<|", "|>", ".", "!?", "é", "É.", "…", "9a", "\u0301", "İ", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    encoder = WordEncoder(tokenizer)
    for row, data, borders in text_groups(pa.array(texts), 4096):
        ids, counts = encoder.encode(data, borders)
        found = np.split(ids, np.cumsum(counts)[:-1])
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts[row : row + len(counts)]]
        assert [x.tolist() for x in found] == expected


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "tokens"))
    assert token_file_index(read_token_files(spark, str(tmp_path / "tokens"))).count() == 0


def test_words_with_accents_are_remembered_apart_from_their_marks():
    encoder = WordEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    for _, data, borders in text_groups(pa.array(["été, été! été; où, où! où;"])):
        encoder.encode(data, borders)
    assert len(encoder.words) == 5
