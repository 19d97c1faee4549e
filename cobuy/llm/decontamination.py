"""Finding and removing benchmark passages in training documents.

A benchmark item is a set of phrases: every run of ``window`` consecutive
words, or the whole item if it is shorter.  Words are runs of ASCII letters,
digits and non-ASCII characters; A-Z count as lower case.  Each task builds an
FM-index over a shard of its documents and looks up all phrases at once.

Only stretches made of benchmark words alone, and as long as the shortest
phrase, can hold an occurrence, so the index leaves out everything else.
The benchmark is taken in blocks of bounded size; every block meets all
documents, and no shuffle is needed.  After a few blocks the result is
written, so a task never holds the whole benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.fm_index import FmIndex
from cobuy.llm.tables import Shared, written
from cobuy.llm.words import ALPHANUMERIC, find_words, text_groups

# Size of a block of the benchmark, and the blocks that one pass over the documents holds.
BENCHMARK_BLOCK_CHARS = 4 << 20
BLOCKS_PER_PASS = 4


class Phrases:
    """Distinct phrases of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        column = pa.array([text for _, text in items], pa.string())
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, borders in text_groups(column):
            found = find_words(data, borders, ALPHANUMERIC)
            hashes.append(found.hashes())
            counts.append(np.diff(found.first))
        self.vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        numbers = np.append(numbers + 1, 0).astype(np.int32)
        count = np.concatenate(counts)
        phrases = np.where(count > 0, np.maximum(count - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(items)), phrases)
        # Last word of every phrase.  Phrases end in the last column; shorter ones begin with zeros.
        last = np.arange(len(item)) + np.repeat(np.cumsum(count) - count - np.cumsum(phrases) + phrases, phrases)
        length = np.minimum(count, window)[item]
        last += length - 1
        words = np.zeros((len(item), window), np.int32)
        for back in range(window):
            words[:, window - 1 - back] = numbers[np.where(back < length, last - back, -1)]
        self.words, phrase = np.unique(words, axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.words, axis=1)
        # Ids of the items that hold each phrase, one phrase after another.
        named = np.array([x is not None for x, _ in items], bool)[item]
        ids = np.array([x or 0 for x, _ in items], np.int64)[item][named]
        phrase = phrase.ravel()[named]
        order = np.argsort(phrase, kind="stable")
        self.owners = ids[order]
        self.first_owner = np.searchsorted(phrase[order], np.arange(len(self.words) + 1))

    def items(self, phrase: int) -> list[int]:
        return self.owners[self.first_owner[phrase] : self.first_owner[phrase + 1]].tolist()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary; 0 for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def occurrences(phrases: Phrases, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word of every occurrence in a shard of documents.

    ``numbers`` are the vocabulary numbers of the shard's words, and
    ``first[i]:first[i + 1]`` the words of document ``i``.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(numbers):
        return none
    known = numbers > 0
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    inner = first[(first > 0) & (first < len(numbers))]
    begins[inner] = known[inner]
    ends[inner - 1] = known[inner - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = end - begin >= phrases.lengths.min()
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return none
    # Stretches one after another, with a number of no word behind each.
    offset = np.concatenate([[0], np.cumsum(size + 1)])
    word = np.arange(offset[-1]) - np.repeat(offset[:-1] - begin, size + 1)
    text = numbers[np.minimum(word, len(numbers) - 1)]
    text[offset[1:] - 1] = len(phrases.vocabulary) + 1
    index = FmIndex(np.append(text, 0))
    low, high = index.find(phrases.words, phrases.lengths)
    count = high - low
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
    return np.repeat(np.arange(len(count)), count), word[index.positions(rows)]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.concatenate([new[1:], [True]])]


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.get()
        for batch in batches:
            old = batch.column("passages").to_pylist()
            found = []
            for row, data, borders in text_groups(batch.column("text")):
                words = find_words(data, borders, ALPHANUMERIC)
                phrase, at = occurrences(phrases, phrases.numbers(words.hashes()), words.first)
                doc = np.searchsorted(words.first, at, side="right") - 1
                order = np.argsort(doc, kind="stable")
                edges = np.searchsorted(doc[order], np.arange(len(borders)))
                for i in range(len(borders) - 1):
                    before = old[row + i]
                    result = {"n_words": int(words.first[i + 1] - words.first[i]), "spans": [], "items": []}
                    hits = order[edges[i] : edges[i + 1]]
                    if before is not None:
                        result |= {"spans": before["spans"], "items": before["items"]}
                    if len(hits):
                        starts = at[hits] - words.first[i]
                        ends = starts + phrases.lengths[phrase[hits]]
                        starts, ends = _merged(
                            np.concatenate([starts, [s["start"] for s in result["spans"]]]).astype(np.int64),
                            np.concatenate([ends, [s["end"] for s in result["spans"]]]).astype(np.int64),
                        )
                        result["spans"] = [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                        owners = {x for p in np.unique(phrase[hits]).tolist() for x in phrases.items(p)}
                        result["items"] = sorted(owners.union(result["items"]))
                    found.append(result)
            passages = pa.array(found, batch.schema.field("passages").type)
            yield batch.set_column(batch.schema.get_field_index("passages"), "passages", passages)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, passages in enumerate(batch.column("passages").to_pylist()):
            if passages["spans"]:
                data = texts[i].encode()
                words = find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ALPHANUMERIC)
                kept, at = [], 0
                for span in passages["spans"]:
                    kept.append(data[at : words.start[span["start"]]])
                    at = words.end[span["end"] - 1]
                texts[i] = b"".join([*kept, data[at:]]).decode()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


PASSAGES = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<bigint>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Finds the benchmark passages of every document.

    ``docs`` needs a ``text`` column, ``benchmark`` has ``item_id`` and
    ``text``.  Returns one row per document with ``row`` (the input columns),
    ``text`` and ``passages``: its word count, the merged word spans inside
    any occurrence (``end`` exclusive) and the ids of the items that occur.

    Null and wordless texts contain nothing, and null or wordless items match
    nothing.  An item with a null id marks words but is not listed.
    """
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        "text",
        F.lit(None).cast(PASSAGES).alias("passages"),
    )
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BENCHMARK_BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        items = benchmark.where(part == block).select("item_id", "text").distinct().collect()
        phrases = Shared(docs.sparkSession, Phrases([tuple(item) for item in items], window))
        found = found.mapInArrow(_search(phrases), found.schema)
        if (block + 1) % BLOCKS_PER_PASS == 0 and block + 1 < blocks:
            found = written(found, "found_passages")
    return found


def remove_passages(found: DataFrame) -> DataFrame:
    """Cuts the spans of ``find_passages`` out of ``text``; the rest stays as it is."""
    return found.mapInArrow(_cut, found.schema)
