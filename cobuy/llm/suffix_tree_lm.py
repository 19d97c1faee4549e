"""Scoring text with a probabilistic suffix tree.

Every word (and the end of a text) is a token.  Its probability follows from
the words before it: a context of up to four words is in the tree if the
training texts hold it often enough and it predicts what follows better than
the shorter context does.  A token's count in a context is smoothed with its
probability in the shorter one::

    p(word | context) = (count + strength * p(word | shorter)) / (size + strength)

Each context has the strength that predicts its own occurrences best when the
occurrence in question is left out.  Below the empty context lies a model of
spelling, learned from byte pairs of words seen once: the share of all unseen
words is divided among them by spelling, so the probabilities of all possible
words still sum to one.

The tree grows with the training texts and stays distributed.  Documents are
handled in blocks.  A block counts its own words and word sequences, and gets
back the total counts of those that other blocks hold too, and the contexts of
the tree that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.tables import Shared, WorkTables
from cobuy.llm.words import LOWER, NOT_SPACE, Words, find_words, mix, text_groups

BLOCK_BYTES = 8 << 20
START_HASH, END_HASH = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x5851F42D4C957F2D)
STEP = np.uint64(0xD6E8FEB86659FD93)

MOST_WORDS_BACK = 4
# Training texts must hold a context this often.
LEAST_COUNT = 10
STRENGTHS = (2.0, 20.0, 200.0, 2000.0)
# Strength of the shorter contexts while a context is tested.
TRIAL_STRENGTH = 100.0
# In spelling, the border of a word counts as a byte of its own.
BORDER, BYTES = 256, 257


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, size = TaskContext.get().partitionId() << 24, 0
    for batch in batches:
        ends = size + np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        yield batch.append_column("block", pa.array(first + ends // BLOCK_BYTES))
        size = int(ends[-1]) if len(ends) else size


@dataclass
class Tokens:
    """Tokens of texts one after another, each text behind a start mark.

    ``first`` has the position of every start mark, ``learn`` tells which
    tokens (and start marks) are of training texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    learn: np.ndarray

    @property
    def scored(self) -> np.ndarray:
        scored = np.ones(len(self.hashes), bool)
        scored[self.first] = False
        return scored


def _token_groups(docs: pa.Table | pa.RecordBatch) -> Iterator[tuple[Words, Tokens]]:
    learn = np.asarray(docs.column("learn"))
    for row, data, borders in text_groups(docs.column("text")):
        words = find_words(data, borders, NOT_SPACE)
        sizes = np.diff(words.first) + 2
        stop = np.cumsum(sizes)
        hashes, inner = np.empty(stop[-1], np.uint64), np.ones(stop[-1], bool)
        inner[stop - sizes] = inner[stop - 1] = False
        hashes[stop - sizes], hashes[stop - 1], hashes[inner] = START_HASH, END_HASH, words.hashes()
        yield words, Tokens(hashes, stop - sizes, np.repeat(learn[row : row + len(sizes)], sizes))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _word_and_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of each block's words (``listed``) and pairs of neighbours."""

    def results(block, parts):
        for listed, counted in zip((True, False), parts, strict=True):
            keys, counts = _summed(*(np.concatenate(x) for x in zip(*counted, strict=True)))
            columns = [np.full(len(keys), block), keys.view(np.int64), np.full(len(keys), listed), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "key", "listed", "n"])

    current, parts = None, ([], [])
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]])) if len(blocks) else []
        for start, stop in zip(edges, [*edges[1:], len(blocks)], strict=True):
            if blocks[start] != current and parts[0]:
                yield from results(current, parts)
                parts = ([], [])
            current = blocks[start]
            for _, tokens in _token_groups(batch.slice(start, stop - start)):
                at = np.flatnonzero(tokens.scored)
                parts[0].append(_summed(tokens.hashes[at], tokens.learn[at]))
                parts[1].append(_summed(mix(tokens.hashes[at - 1] * STEP + tokens.hashes[at]), tokens.learn[at]))
    if parts[0]:
        yield from results(current, parts)


@dataclass
class Vocabulary:
    """Number of training tokens, of different ones and of those seen once, and
    the log probability (base 10) of each byte after another."""

    tokens: int
    distinct: int
    once: int
    spelling: np.ndarray

    def spelled(self, words: Words) -> np.ndarray:
        """Log probability of every word by its spelling."""
        low = LOWER[words.data].astype(np.int64)
        sums = np.concatenate([[0.0, 0.0], np.cumsum(self.spelling[low[:-1], low[1:]])])
        inside = sums[words.end] - sums[words.start + 1]
        return self.spelling[BORDER, low[words.start]] + inside + self.spelling[low[words.end - 1], BORDER]


class Answers:
    """Values by key, for the keys that a block has been sent."""

    def __init__(self, answers: pa.Table, column: str):
        given = answers.filter(answers.column(column).is_valid())
        keys = given.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], given.column(column).to_numpy()[order]

    def get(self, keys: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return otherwise
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], otherwise)


@dataclass
class Sequences:
    """The different word sequences that end a context of one length with a token.

    ``one`` is a position of each sequence's last token, ``context`` and
    ``size`` are the context's hash and count, ``own`` and ``total`` the
    sequence's training count in the block and everywhere.  ``at`` has all
    positions, and ``which`` the sequence at each.
    """

    one: np.ndarray
    context: np.ndarray
    size: np.ndarray
    own: np.ndarray
    total: np.ndarray
    at: np.ndarray
    which: np.ndarray


class Block:
    """The documents of a block, with the total counts of their words."""

    def __init__(self, docs: pa.Table, answers: pa.Table, vocabulary: Vocabulary | None = None):
        groups, spelled, size = [], [], 0
        for words, tokens in _token_groups(docs):
            groups.append((tokens.hashes, tokens.first + size, tokens.learn))
            size += len(tokens.hashes)
            if vocabulary:
                logs = np.full(len(tokens.hashes), vocabulary.spelling[BORDER, BORDER])
                logs[tokens.scored & (tokens.hashes != END_HASH)] = vocabulary.spelled(words)
                spelled.append(logs)
        self.tokens = Tokens(*(np.concatenate(x) for x in zip(*groups, strict=True)))
        self.scored = self.tokens.scored
        self.totals = Answers(answers, "total")
        # A text has one start and one end.
        hashes = np.where(self.scored, self.tokens.hashes, END_HASH)
        keys, which = np.unique(hashes, return_inverse=True)
        own = np.bincount(which, self.tokens.learn & self.scored, len(keys))
        self.counts = self.totals.get(keys, own)[which]
        if vocabulary:
            # The share of unseen words is that of words seen once.  What their
            # spelling adds is kept apart, as it may be too small for a float.
            self.spelled = np.concatenate(spelled)
            unseen = max(vocabulary.once, 1)
            spelling = np.where(self.counts > 0, 10**self.spelled, 1.0)
            self.probs = (self.counts + unseen * spelling) / (vocabulary.tokens + unseen)

    def sequences(self, most_words_back: int = MOST_WORDS_BACK) -> Iterator[Sequences]:
        """Sequences after frequent contexts of one word, of two, and so on."""
        hashes, counts = self.tokens.hashes, self.counts
        for _ in range(most_words_back):
            at = np.flatnonzero(self.scored[1:] & (counts[:-1] >= LEAST_COUNT)) + 1
            keys, which = np.unique(mix(hashes[at - 1] * STEP + self.tokens.hashes[at]), return_inverse=True)
            one = np.empty(len(keys), np.int64)
            one[which] = at
            own = np.bincount(which, self.tokens.learn[at], len(keys))
            total = self.totals.get(keys, own)
            yield Sequences(one, hashes[one - 1], counts[one - 1], own, total, at, which)
            hashes, counts = np.zeros(len(hashes), np.uint64), np.zeros(len(counts))
            hashes[at], counts[at] = keys[which], total[which]


def _byte_pairs(docs: pa.Table, once: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the byte pairs in the words at the marked tokens."""
    counts, size = np.zeros(BYTES * BYTES, np.int64), 0
    for words, tokens in _token_groups(docs):
        inner = tokens.scored & (tokens.hashes != END_HASH)
        marked = once[size : size + len(inner)][inner]
        size += len(inner)
        start, end = words.start[marked], words.end[marked]
        low = LOWER[words.data].astype(np.int64)
        second = np.zeros(len(low) + 2, np.int64)
        second[start + 1] += 1
        second[end] -= 1
        second = np.flatnonzero(np.cumsum(second))
        for codes in (low[second - 1] * BYTES + low[second], BORDER * BYTES + low[start], low[end - 1] * BYTES + BORDER):
            counts += np.bincount(codes, minlength=len(counts))
    codes = np.flatnonzero(counts)
    return codes.astype(np.uint64), counts[codes]


def _longer_counts(key, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Training counts of a block's sequences of three words and more.

    Only sequences whose neighbouring words all form frequent pairs are
    counted, as no other can follow a frequent context.  The rows marked as
    ``listed`` count byte pairs in words that the training texts hold once.
    """
    block = Block(docs, answers)
    pairs = next(block.sequences(1))
    hashes, frequent = np.zeros(len(block.scored), np.uint64), np.zeros(len(block.scored), bool)
    hashes[pairs.at] = mix(block.tokens.hashes[pairs.at - 1] * STEP + block.tokens.hashes[pairs.at])
    frequent[pairs.at] = (pairs.total >= LEAST_COUNT)[pairs.which]
    after_pair = block.scored & np.concatenate([[False], frequent[:-1]])
    possible, parts = after_pair, []
    for _ in range(2, MOST_WORDS_BACK + 1):
        at = np.flatnonzero(possible)
        longer = np.zeros(len(hashes), np.uint64)
        longer[at] = mix(hashes[at - 1] * STEP + block.tokens.hashes[at])
        parts.append(_summed(longer[at], block.tokens.learn[at]))
        hashes, possible = longer, after_pair & np.concatenate([[False], possible[:-1]])
    parts.append(_byte_pairs(docs, (block.counts == 1) & block.tokens.learn))
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    listed = np.arange(len(keys)) >= len(keys) - len(parts[-1][0])
    columns = [np.full(len(keys), key[0].as_py()), keys.view(np.int64), listed, counts]
    return pa.table([pa.array(c) for c in columns], ["block", "key", "listed", "n"])


def _context_gains(shared):
    """What each context adds to the log probability of the block's training texts, by strength."""

    def run(key, docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs, answers, shared.get())
        contexts, gains = [], []
        for found in block.sequences():
            shorter = block.probs[found.one]
            block.probs[found.at] = ((found.total + TRIAL_STRENGTH * shorter) / (found.size + TRIAL_STRENGTH))[found.which]
            own = found.own > 0
            others, size, shorter, weight = found.total[own] - 1, found.size[own] - 1, shorter[own], found.own[own]
            distinct, which = np.unique(found.context[own], return_inverse=True)
            contexts.append(distinct)
            gains.append(
                [
                    np.bincount(which, weight * np.log((others + s * shorter) / ((size + s) * shorter)), len(distinct)).astype(np.float32)
                    for s in STRENGTHS
                ]
            )
            # Texts to score need their contexts too, whether or not they add to the gains.
            rest = np.setdiff1d(found.context, distinct)
            contexts.append(rest)
            gains.append([np.zeros(len(rest), np.float32)] * len(STRENGTHS))
        keys = np.concatenate(contexts)
        columns = [np.full(len(keys), key[0].as_py()), keys.view(np.int64), *(np.concatenate(g) for g in zip(*gains, strict=True))]
        return pa.table([pa.array(c) for c in columns], ["block", "key", *(f"gain{i}" for i in range(len(STRENGTHS)))])

    return run


def _scores(shared):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        vocabulary = shared.get()
        block, strengths = Block(docs, answers, vocabulary), Answers(answers, "strength")
        for found in block.sequences():
            shorter = block.probs[found.one]
            strength = strengths.get(found.context, np.full(len(found.context), np.inf))
            kept = np.isfinite(strength)
            probs = shorter.copy()
            probs[kept] = ((found.total + strength * shorter)[kept]) / (found.size + strength)[kept]
            block.probs[found.at] = probs[found.which]
        seen, first = block.counts > 0, block.tokens.first
        base = np.log10((block.counts + 1) / (vocabulary.tokens + vocabulary.distinct + 1))
        score = np.log10(block.probs) + np.where(seen, 0, block.spelled)

        def of_texts(values):
            return np.add.reduceat(np.where(block.scored, values, 0), first)

        columns = {
            "n_tokens": of_texts(np.ones(len(seen), np.int64)),
            "n_known": of_texts(seen.astype(np.int64)),
            "base_score": of_texts(base),
            "score": of_texts(score),
            "unseen_base_score": of_texts(np.where(seen, 0, base)),
            "unseen_score": of_texts(np.where(seen, 0, score)),
        }
        return pa.table({"doc_id": docs.column("doc_id"), "learn": docs.column("learn"), **columns})

    return run


def _with_totals(counts: DataFrame) -> DataFrame:
    """Total counts of all ``listed`` keys, and of those that other blocks count too (``shared``)."""
    by_key = Window.partitionBy("key")
    totals = counts.select(
        "block",
        "key",
        "listed",
        "n",
        F.sum("n").over(by_key).alias("total"),
        (F.row_number().over(by_key.orderBy("block")) == 1).alias("first_row"),
    )
    return totals.withColumn("shared", F.col("total") > F.col("n")).where("listed or shared").drop("n")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log probability (base 10) of every text, learned from the rows marked by ``learn``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and
    consists of the end token.  Returns ``doc_id``, ``learn``, ``n_tokens``,
    ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (each token by its own count, with one added) and ``score``;
    ``unseen_base_score`` and ``unseen_score`` are the parts of both that come
    from tokens not in the training texts.  With no training rows, all tokens
    are unseen.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = tables.write(
        rows.mapInArrow(_blocks, "doc_id bigint, text string, learn boolean, block bigint"), "text_blocks"
    )
    count_columns = "block bigint, key bigint, listed boolean, n bigint"
    counts = tables.write(_with_totals(blocks.mapInArrow(_word_and_pair_counts, count_columns)), "word_counts")
    tokens, distinct, once = (
        counts.where("listed and first_row and total > 0")
        .agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*"), F.count_if(F.col("total") == 1))
        .first()
    )

    def with_answers(answers):
        return blocks.groupBy("block").cogroup(answers.groupBy("block"))

    totals = counts.where("shared").select("block", "key", "total")
    longer = tables.write(_with_totals(with_answers(totals).applyInArrow(_longer_counts, count_columns)), "sequence_counts")
    totals = totals.unionByName(longer.where("not listed").select("block", "key", "total"))
    pairs = longer.where("listed and first_row").select("key", "total").toArrow()
    spelling = np.ones(BYTES * BYTES)
    spelling[pairs.column("key").to_numpy()] += pairs.column("total").to_numpy()
    spelling = spelling.reshape(BYTES, BYTES)
    vocabulary = Shared(spark, Vocabulary(tokens, distinct, once, np.log10(spelling / spelling.sum(axis=1, keepdims=True))))
    names = [f"gain{i}" for i in range(len(STRENGTHS))]
    gains = with_answers(totals).applyInArrow(
        _context_gains(vocabulary), ", ".join(["block bigint, key bigint", *(f"{name} float" for name in names)])
    )
    gains = gains.select("block", "key", *(F.sum(name).over(Window.partitionBy("key")).alias(name) for name in names))
    best = F.greatest(*names)
    strength = F.coalesce(*(F.when(F.col(name) == best, F.lit(s)) for name, s in zip(names, STRENGTHS, strict=True)))
    contexts = tables.write(gains.where(best > 0).select("block", "key", strength.alias("strength")), "contexts")
    scored = with_answers(totals.unionByName(contexts, allowMissingColumns=True)).applyInArrow(
        _scores(vocabulary),
        "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, base_score double, score double,"
        " unseen_base_score double, unseen_score double",
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
