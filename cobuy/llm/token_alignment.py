"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers must reproduce the text byte for byte, the first one with a
space put before it, as the second one does by itself.  Texts where they do
not are left without tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import Shared, written

# Splits a text before byte-level merges: endings, words, numbers, signs and spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of texts aligned at once; a longer text is aligned on its own.
GROUP_CHARS = 1 << 19
# Id pairs whose counts a task holds at once; more are handled in further passes.
PAIRS_PER_PASS = 4_000_000


def byte_of_character() -> dict[str, int]:
    """The characters that stand for the 256 byte values in byte-level vocabularies.

    Printable Latin-1 characters stand for their own code; the other bytes
    take the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Bytes and id of every entry that merges can produce.

    Raises ValueError for a vocabulary whose merges are not in the order of
    the ids they produce, since ids are used as merge ranks.
    """
    model, special = (found := json.loads(tokenizer_json))["model"], {t["content"] for t in found["added_tokens"]}
    byte = byte_of_character()
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("merges are not in the order of their ids")
    return {bytes(byte[c] for c in entry): i for entry, i in model["vocab"].items() if entry not in special}


class TokenSide:
    """Ids of one tokenizer, with the bytes of each."""

    def __init__(self, entries: dict[int, bytes]):
        self.bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.lengths = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))


class ByteLevelSide(TokenSide):
    """Byte-level merges over a text with a space before it."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        ranks = byte_level_ranks(tokenizer_json)
        super().__init__({i: b for b, i in ranks.items()})
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceSide(TokenSide):
    """Sentence pieces, which put a space before the text themselves."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = ((i, self.processor.id_to_piece(i), self.processor.is_byte(i)) for i in range(self.processor.get_piece_size()))
        super().__init__({i: bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for i, p, is_byte in pieces})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@dataclass
class Tokens:
    """Tokens of several documents, one after another, placed by their bytes."""

    ids: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, side: TokenSide, encoded: list[list[int]]) -> Tokens:
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        end = np.cumsum(side.lengths[ids])
        doc = np.repeat(np.arange(len(encoded)), np.fromiter(map(len, encoded), np.int64, len(encoded)))
        return cls(ids, doc, end - side.lengths[ids], end)

    def starts(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.start, "doc": self.doc, name: np.arange(len(self.ids))})


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all token pairs that share a byte.

    Of two overlapping tokens, one covers the start of the other; equal
    starts are taken from the first direction only.
    """
    left, right = a.starts("a"), b.starts("b")
    from_a = pd.merge_asof(left, right, on="start", by="doc")
    from_b = pd.merge_asof(right, left, on="start", by="doc")
    from_b = from_b[a.start[from_b["a"]] < b.start]
    both = [np.concatenate([from_a[side].to_numpy(np.int64), from_b[side].to_numpy(np.int64)]) for side in "ab"]
    return both[0], both[1]


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group."""

    def __init__(self, a: TokenSide, b: TokenSide):
        self.first_b = 2 * len(a.bytes)
        self.parts = [f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for i in range(len(side.bytes)) for mark in marks]

    def texts(self, a: Tokens, b: Tokens, docs: int) -> tuple[list[str], np.ndarray]:
        """The written groups of each document, and their number."""
        near = np.minimum(np.searchsorted(b.end, a.end), len(b.end) - 1)
        closes_a, closes_b = b.end[near] == a.end, np.zeros(len(b.end), bool)
        closes_b[near[closes_a]] = True
        a_until, b_until = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        parts = np.empty(len(a.ids) + len(b.ids), np.int64)
        b_before = np.concatenate([[0], b_until])[np.cumsum(closes_a) - closes_a]
        parts[np.arange(len(a.ids)) + b_before] = 2 * a.ids + closes_a
        parts[np.arange(len(b.ids)) + a_until[np.cumsum(closes_b) - closes_b]] = self.first_b + 2 * b.ids + closes_b
        ends = np.cumsum(np.bincount(a.doc, minlength=docs) + np.bincount(b.doc, minlength=docs))
        texts, start = [], 0
        for end in ends:
            texts.append("".join(map(self.parts.__getitem__, parts[start:end].tolist()))[:-1])
            start = end
        return texts, np.bincount(a.doc[closes_a], minlength=docs)


class Aligner:
    """Aligns groups of texts; made once in each task from the tokenizers' files."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = ByteLevelSide(tokenizer_json), PieceSide(piece_model)
        self.writer = GroupWriter(self.a, self.b)

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts, written groups and linked id pairs of each text."""
        filled = [i for i, t in enumerate(texts) if t]
        expected = [(" " + texts[i]).encode() for i in filled]
        encoded = [side.encode([texts[i] for i in filled]) for side in (self.a, self.b)]
        whole = [
            all(b"".join(map(side.bytes.__getitem__, ids[i])) == text for side, ids in zip((self.a, self.b), encoded, strict=True))
            for i, text in enumerate(expected)
        ]
        rows = np.array([r for r, w in zip(filled, whole, strict=True) if w], np.int64)
        a, b = (
            Tokens.of(side, [t for t, w in zip(ids, whole, strict=True) if w])
            for side, ids in zip((self.a, self.b), encoded, strict=True)
        )
        found = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")}
        hashes = [""] * len(texts)
        pairs = uses = np.zeros(0, np.int64)
        if len(rows):
            left, right = overlaps(a, b)
            written_groups, found["n_groups"][rows] = self.writer.texts(a, b, len(rows))
            for row, text in zip(rows, written_groups, strict=True):
                hashes[row] = hashlib.sha256(text.encode()).hexdigest()
            for name, docs in (("n_a", a.doc), ("n_b", b.doc), ("n_links", a.doc[left])):
                found[name][rows] = np.bincount(docs, minlength=len(rows))
            possible = len(self.a.bytes) * len(self.b.bytes)
            keys = np.sort(a.doc[left] * possible + a.ids[left] * len(self.b.bytes) + b.ids[right])
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            uses = np.diff(first, append=len(keys))
            doc, pairs = np.divmod(keys[first], possible)
            found["n_pairs"][rows] = np.bincount(doc, minlength=len(rows))
        offsets = np.concatenate([[0], np.cumsum(found.pop("n_pairs"))]).astype(np.int32)
        lists = {"pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "uses": pa.ListArray.from_arrays(offsets, pa.array(uses))}
        return {name: pa.array(values) for name, values in found.items()} | {"groups_sha256": pa.array(hashes)} | lists


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """A text column in slices of about GROUP_CHARS, each with its first row."""
    first, size, part = 0, 0, []
    for row, text in enumerate(texts):
        text = text.as_py()
        if part and size + len(text or "") > GROUP_CHARS:
            yield first, part
            first, size, part = row, 0, []
        part.append(text)
        size += len(text or "")
    if part:
        yield first, part


COUNTS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
PAIR_LISTS = "pairs array<bigint>, uses array<bigint>"


def align_documents(docs: DataFrame, tokenizer_file: str | None = None, piece_file: str | None = None) -> tuple[DataFrame, int]:
    """Aligns the tokens of every whole text; also returns the number of ids of the second side.

    A row's ``pairs`` are its distinct linked id pairs, as ``id_a * ids_b + id_b``;
    ``uses`` says how many links each has.  The files default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    files = Shared(docs.sparkSession, (tokenizer_json, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(*files.get())
            for row, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(row, len(texts))} | aligner.align(texts))

    aligned = docs.select("doc_id", "text").mapInArrow(run, f"{COUNTS}, {PAIR_LISTS}")
    return aligned, len(PieceSide(model).bytes)


def pair_counts(aligned: DataFrame, ids_b: int) -> DataFrame:
    """For each linked id pair the documents that hold it, and whether its first id has no commoner pair."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    # Each first id has at most ids_b rows.
    commonest = F.expr(f"max(docs) OVER (PARTITION BY pair DIV {ids_b})")
    return counts.select("pair", "docs", (F.col("docs") == commonest).alias("is_best"))


def add_pair_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds the counts in ``counts`` to ``n_best`` and ``count_sum`` of every document."""
    table = counts.orderBy("pair").toArrow()
    shared = Shared(aligned.sparkSession, [table[c].to_numpy() for c in ("pair", "docs", "is_best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, is_best = shared.get()
        for batch in batches:
            pairs, uses = (batch.column(c).flatten().to_numpy() for c in ("pairs", "uses"))
            sizes = batch.column("pairs").value_lengths().to_numpy()
            place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            uses = uses * (known[place] == pairs) if len(known) else uses * 0
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for name, value in (("n_best", is_best), ("count_sum", docs)):
                sums = np.concatenate([[0], np.cumsum(uses * value[place] if len(known) else uses)])
                ends = np.cumsum(sizes)
                columns[name] = pa.array(columns[name].to_numpy() + sums[ends] - sums[ends - sizes])
            yield pa.RecordBatch.from_pydict(columns)

    return aligned.mapInArrow(run, aligned.schema)


def align_tokenizers(docs: DataFrame, tokenizer_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers relate in every document of ``docs``.

    Returns for each row its ``doc_id``; ``n_a`` and ``n_b``, its tokens on
    both sides; ``n_groups``, the pieces between bytes where tokens of both
    sides end; ``n_links``, token pairs with a byte in common; ``n_best``, links
    whose id pair is in as many documents as any pair of its first id;
    ``count_sum``, those numbers of documents over all links; and
    ``groups_sha256``, a hash of the ids of all groups.

    A null or empty text, and one that either tokenizer changes, has zeros and
    an empty hash.  Repeated rows count as documents of their own.  Columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    aligned, ids_b = align_documents(docs, tokenizer_file, piece_file)
    aligned = written(aligned, "aligned_tokens")
    counts = written(pair_counts(aligned, ids_b), "token_pairs")
    passes = max(1, -(-counts.count() // PAIRS_PER_PASS))
    scored = aligned.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for i in range(passes):
        # Tables are written between passes, so that tasks hold one part of the counts at a time.
        scored = scored if i == 0 else written(scored, "scored_tokens")
        scored = add_pair_scores(scored, counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == i))
    return scored.drop("pairs", "uses")
