"""Documents as token ids in ORC files.

Rows lie in ascending ``doc_id`` order over all files.  ORC stores the ids
with run-length encoding in stripes that tasks read in parallel; row indexes
and a Bloom filter on ``doc_id`` let readers skip stripes when they look for
single documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.words import LOWER, Words, find_words, text_groups

# Encoded words that a task remembers, and the bytes of text whose new words are
# encoded together; both bound a task's memory.
REMEMBERED_WORDS = 400_000
GROUP_BYTES = 512 << 10
# Words of letters that are encoded as one text.
JOINED_WORDS = 100

_BYTES = np.arange(256)
LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
MARK = (_BYTES > 32) & (_BYTES < 127) & ~LETTER & ~((_BYTES >= ord("0")) & (_BYTES <= ord("9")))


def _positions(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``, one range after another."""
    ends = np.cumsum(size)
    return np.arange(size.sum()) - np.repeat(ends - size - start, size)


def letter_bytes(data: np.ndarray, further: np.ndarray) -> np.ndarray:
    """Which bytes are of ASCII letters, or of two-byte characters that ``further`` flags by code point."""
    found = LETTER[data]
    at = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    at = at[further[(data[at].astype(np.int64) & 0x1F) << 6 | data[at + 1] & 0x3F]]
    found[at] = found[at + 1] = True
    return found


def marks_apart(words: Words, borders: np.ndarray, further: np.ndarray) -> tuple[Words, np.ndarray]:
    """Cuts words of letters with punctuation marks behind them in two.

    Also tells which of the resulting words have letters only.  ``further``
    flags the letters besides those of ASCII.
    """
    letters, marks = (
        np.concatenate([[0], np.cumsum(kind, dtype=np.int32)])
        for kind in (letter_bytes(words.data, further), MARK[words.data])
    )
    size = words.end - words.start
    n_letters = letters[words.end] - letters[words.start]
    cut = words.start + n_letters
    lettered = (n_letters > 0) & (letters[cut] - letters[words.start] == n_letters)
    marked = lettered & (n_letters < size) & (n_letters + marks[words.end] - marks[words.start] == size)
    parts = 1 + marked
    head = (np.cumsum(parts) - parts)[marked]
    start, end = np.repeat(words.start, parts), np.repeat(words.end, parts)
    only_letters = np.repeat(lettered & (marked | (n_letters == size)), parts)
    start[head + 1] = end[head] = cut[marked]
    only_letters[head + 1] = False
    return Words(words.data, start, end, np.searchsorted(start, borders)), only_letters


def lower_case(words: Words, chosen: np.ndarray) -> np.ndarray:
    """The bytes of all words, A-Z in lower case in the ``chosen`` ones."""
    at = np.flatnonzero(LOWER[words.data] != words.data)
    at = at[chosen[np.searchsorted(words.start, at, side="right") - 1]]
    data = words.data.copy()
    data[at] = LOWER[data[at]]
    return data


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    Right for tokenizers that treat white space as a border and drop it, and
    never join letters with the punctuation marks behind them: there a text's
    ids are the ids of its words and marks, one after another.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        upper, lower = (tokenizer.encode(text, add_special_tokens=False).ids for text in ("WORD Is", "word is"))
        self.ignores_case = upper == lower
        # Tokens that end a word, for vocabularies that mark them.
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.letters = self.further_letters()
        # Hashes of remembered words in order, where their ids lie, and in how many groups they were found.
        self.words = np.zeros(0, np.uint64)
        self.start, self.size, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.int32)

    @classmethod
    def going_on(cls, state: dict) -> WordEncoder:
        """Takes over the attributes of an earlier encoder, and adds its own words to them."""
        encoder = cls.__new__(cls)
        encoder.__dict__ = state
        return encoder

    def further_letters(self) -> np.ndarray:
        """Flags the letters from U+0080 to U+07FF that the tokenizer keeps apart from marks behind them.

        It does not for those that it turns into a letter and an accent.
        """
        found = np.zeros(0x800, bool)
        letters = [c for c in map(chr, range(0x80, 0x800)) if c.isalpha()]
        alone, marked, mark = (
            [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            for texts in (letters, [c + "," for c in letters], [","])
        )
        found[[ord(c) for c, a, b in zip(letters, alone, marked, strict=True) if a + mark[0] == b]] = True
        return found

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and each text's number of ids."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.int32, int(size.sum())), size

    def ids_of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``ids_of`` for words of letters, which are cheaper to encode together."""
        if self.ends_word.any():
            ids, _ = self.ids_of([" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        return self.ids_of(words)

    def remember(self, hashes: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(size) - size)
        self.size, self.uses = np.insert(self.size, at, size), np.insert(self.uses, at, 0)
        self.ids = np.concatenate([self.ids, ids])

    def forget(self) -> None:
        """Drops words found in one group only; all of them if the others are too many."""
        kept = self.uses > 1
        if 2 * kept.sum() > REMEMBERED_WORDS:
            kept[:] = False
        self.words, self.start, self.size, self.uses = (x[kept] for x in (self.words, self.start, self.size, self.uses))
        self.ids = self.ids[_positions(self.start, self.size)]
        self.start = np.cumsum(self.size) - self.size

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a group of texts, and the number of ids of each text."""
        words, only_letters = marks_apart(find_words(data, borders), borders, self.letters)
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        if self.ignores_case:  # special tokens, which heed case, have marks
            words.data = lower_case(words, only_letters)
        distinct, at, inverse = np.unique(words.exact_hashes(), return_index=True, return_inverse=True)
        new = np.searchsorted(self.words, distinct, "left") == np.searchsorted(self.words, distinct, "right")
        raw = data.tobytes()
        for chosen, encode in ((new & only_letters[at], self.ids_of_letters), (new & ~only_letters[at], self.ids_of)):
            if chosen.any():
                own = zip(words.start[at[chosen]].tolist(), words.end[at[chosen]].tolist(), strict=True)
                self.remember(distinct[chosen], *encode([raw[a:b].decode() for a, b in own]))
        place = np.searchsorted(self.words, distinct)
        self.uses[place] += 1
        word = place[inverse]
        size = self.size[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[_positions(self.start[word], size)], np.diff(ends[words.first])


def _encode(state, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # A worker keeps the value, with all words remembered so far, for its next tasks.
        encoder = WordEncoder.going_on(state.value)
        for batch in batches:
            for row, data, borders in text_groups(batch.column("text"), GROUP_BYTES):
                ids, counts = encoder.encode(data, borders)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.ListArray.from_arrays(offsets, ids.astype(np.int32))],
                    ["doc_id", "token_ids"],
                )

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Encodes whole texts and writes them to a new folder of ORC files.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and
    becomes the end id alone.  Null ids come first; rows with equal ids are
    ordered by their text.  ``position`` numbers the rows: its high bits are
    the file's number, its low bits the row in the file.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    state = docs.sparkSession.sparkContext.broadcast(vars(WordEncoder(tokenizer)))
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.mapInArrow(_encode(state, end_id), "doc_id bigint, token_ids array<int>")
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("position", F.monotonically_increasing_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("doc_id bigint, token_ids array<int>, n_tokens bigint, position bigint").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("token_ids")
        offsets = ids.offsets.to_numpy()
        values = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("position"), pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "position", "n_tokens", "ids_crc32"],
        )


def token_file_index(tokens: DataFrame) -> DataFrame:
    """Where each document's ids lie in the whole sequence, with a checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` over the ids as little-endian 32-bit
    integers.  Running sums are taken per file, on top of the totals of the
    files before it.
    """
    rows = tokens.mapInArrow(_checksums, "doc_id bigint, position bigint, n_tokens bigint, ids_crc32 bigint")
    file = F.shiftright("position", 33).alias("file")
    rows = rows.select("*", file)
    # The stored counts spare reading all ids a second time.
    totals = tokens.groupBy(file).agg(F.sum("n_tokens").alias("file_tokens"))
    files = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("file_tokens").over(files), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, "file").select(
        "doc_id",
        (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
