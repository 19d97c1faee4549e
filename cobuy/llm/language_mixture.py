"""Languages of documents as a mixture.

Each language is a distribution over byte trigrams, learned from labelled
documents.  A document is a bag of words, each written in one of the
languages.  Expectation maximisation estimates the languages' shares; then
languages are dropped one by one, smallest share first, while the likelihood
lost is less than the penalty for a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.tables import Shared
from cobuy.llm.words import LOWER, find_words, text_groups

TRIGRAM_BITS = 15
SMOOTHING = 0.5
ROUNDS = 8
ROUNDS_AFTER_DROP = 2
# Penalty for one more language, in units of half the log of the word count.
PENALTY = 2.0
UNKNOWN = "und"

_BYTES = np.arange(256)
LETTERS = ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (_BYTES >= 0x80)
_CODES = np.where(LETTERS, LOWER, 0x20).astype(np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around each byte; all but letters count as spaces."""
    codes = np.full(len(data) + 2, 0x20, np.uint32)
    codes[1:-1] = _CODES[data]
    joined = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)


@dataclass
class LanguageModel:
    """Names of the languages and their log probabilities per trigram bucket."""

    names: list[str]
    log_probs: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for row, data, borders in text_groups(batch.column("text")):
            buckets = trigrams(data)
            own = langs[row : row + len(borders) - 1]
            letters = LETTERS[data]
            for lang in dict.fromkeys(own.tolist()):
                inside = np.repeat(own == lang, np.diff(borders)) & letters
                found = np.bincount(buckets[inside], minlength=1 << TRIGRAM_BITS)
                counts[lang] = counts.get(lang, 0) + found
    for lang, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(found[seen], pa.int64())],
            ["lang", "bucket", "n"],
        )


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learns one trigram distribution per value of ``lang`` from all rows.

    Rows without a language are ignored.  The model has one fixed-size table
    per language, whatever the number of documents.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("lang", "text")
    counts = rows.mapInArrow(_count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    found = np.array(table.column("lang").to_pylist(), object)
    names = sorted(set(found.tolist()))
    totals = np.full((len(names), 1 << TRIGRAM_BITS), SMOOTHING)
    place = {name: i for i, name in enumerate(names)}
    totals[[place[x] for x in found], table.column("bucket").to_numpy()] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]`` for every non-empty range."""
    return np.add.reduceat(values, first)


def mixture_shares(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language shares of documents whose words start at ``first``.

    ``likelihood`` has a row per word and a column per language; every
    document has at least one word.
    """
    doc = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(likelihood))))
    size = np.bincount(doc)[:, None]

    def improve(shares, rounds):
        for _ in range(rounds):
            parts = shares[doc] * likelihood
            parts /= parts.sum(axis=1, keepdims=True)
            shares = _sums(parts, first) / size
        return shares

    def fit(shares):
        return _sums(np.log((shares[doc] * likelihood).sum(axis=1)), first)

    languages = likelihood.shape[1]
    shares = improve(np.full((len(first), languages), 1 / languages, np.float32), ROUNDS)
    value = fit(shares)
    penalty = PENALTY * 0.5 * np.log(size[:, 0] + 1)
    for _ in range(languages - 1):
        smallest = np.where(shares > 0, shares, np.inf).argmin(axis=1)
        fewer = shares.copy()
        fewer[np.arange(len(first)), smallest] = 0
        single = fewer.sum(axis=1) <= 0
        fewer[single] = shares[single]
        fewer = improve(fewer / fewer.sum(axis=1, keepdims=True), ROUNDS_AFTER_DROP)
        new_value = fit(fewer)
        drop = ~single & (value - new_value < penalty)
        if not drop.any():
            break
        shares[drop], value[drop] = fewer[drop], new_value[drop]
    return shares


def _identify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.get()
        for batch in batches:
            shares = np.zeros((batch.num_rows, len(model.names)), np.float32)
            for row, data, borders in text_groups(batch.column("text")) if model.names else ():
                words = find_words(data, borders, LETTERS)
                count = np.diff(words.first)
                filled = np.flatnonzero(count)
                if not len(filled):
                    continue
                buckets = trigrams(data)
                scores = np.empty((len(words.start), len(model.names)), np.float32)
                inside = LETTERS[data]
                for i, log_probs in enumerate(model.log_probs):
                    scores[:, i] = _sums(np.where(inside, log_probs[buckets], 0), words.start)
                scores -= scores.max(axis=1, keepdims=True)
                likelihood = np.exp(np.maximum(scores, -30))
                shares[row + filled] = mixture_shares(likelihood, words.first[:-1][filled])
            best = shares.argmax(axis=1) if model.names else np.zeros(batch.num_rows, int)
            names, scores = [], []
            for i, text in enumerate(batch.column("text")):
                known = bool(model.names) and shares[i].any()
                # Bytes beyond ASCII are taken for letters above; symbols are not.
                if known and not any(map(str.isalpha, text.as_py()[:1000])):
                    known = any(map(str.isalpha, text.as_py()))
                names.append(model.names[best[i]] if known else UNKNOWN)
                scores.append(float(min(shares[i][best[i]], 1)) if known else 0.0)
            mixture = [
                {name: float(s) for name, s in zip(model.names, row, strict=True) if s > 0} if lang != UNKNOWN else {}
                for row, lang in zip(shares, names, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array([list(m.items()) for m in mixture], pa.map_(pa.string(), pa.float64())),
                ],
                ["row", "lang_pred", "score", "languages"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of every document by its whole text.

    Returns ``row`` (the input columns), ``lang_pred``, the language with the
    largest share, ``score``, that share, and ``languages``, all selected
    languages with their shares.  A null text or one without a letter has the
    language ``und``, score 0 and no languages.
    """
    shared = Shared(docs.sparkSession, model)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    result = rows.select(
        "row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("map<string,double>").alias("languages")
    )
    return rows.mapInArrow(_identify(shared), result.schema)
