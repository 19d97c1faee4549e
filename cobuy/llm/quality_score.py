"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text that is like the good ones compresses better with the good
dictionary.  The difference of the two sizes and the good size, both per byte
of text, become a probability by logistic regression.

The model is fitted on a bounded sample of labelled documents; every document
is scored by its whole text, cut into pieces so that the dictionaries count
throughout and not only at the start of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.tables import Shared

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Bounds of the labelled sample: documents per label, and bytes of one text.
SAMPLE_DOCUMENTS = 2000
SAMPLE_TEXT_BYTES = 64 << 10
PENALTY = 0.01


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


@dataclass
class QualityModel:
    """Dictionary contents for label 0 and 1, the regression's weights and the share of label 1."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray
    share: float

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Constant, size difference and good size per byte of each text."""
        import zstandard

        bad, good = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content), level=LEVEL, write_content_size=False, write_dict_id=False
            )
            for content in self.dictionaries
        )
        rows = np.ones((len(texts), 3))
        for row, text in zip(rows, texts, strict=True):
            parts = pieces(text) or [b""]
            with_good, with_bad = (sum(len(c.compress(p)) for p in parts) for c in (good, bad))
            row[1:] = (with_good - with_bad) / max(len(text), 1), with_good / max(len(text), 1)
            # Very short texts hardly compress; beyond 2 the size says nothing more.
            row[1:] = np.clip(row[1:], -1, 2)
        return rows

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1; an empty text gives no evidence and gets the label's share."""
        score = 1 / (1 + np.exp(-np.clip(self.measure(texts) @ self.weights, -50, 50)))
        return np.where([len(text) > 0 for text in texts], score, self.share)


def _dictionary(texts: list[bytes]) -> bytes:
    """Dictionary of typical content; for samples too small to train on, the texts themselves."""
    import zstandard

    samples = [p for text in texts for p in pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def _log_odds(share: float) -> float:
    return np.log(share / (1 - share))


def fit_model(texts: list[bytes], labels: np.ndarray, share: float | None = None) -> QualityModel:
    """Builds dictionaries from one half of the sample and calibrates on the other.

    ``share`` is the share of label 1 among all labels, by default that of
    the sample; scores are probabilities where labels have that share.  With
    fewer than two texts of a label there is nothing to tell apart; the score
    is then ``share`` for every text.
    """
    labels = np.asarray(labels, float)
    if share is None:
        share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.array([_log_odds(share), 0, 0])
    halves = np.zeros(len(labels), int)
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        halves[own[1::2]] = 1
    dictionaries = tuple(_dictionary([t for t, q, h in zip(texts, labels, halves, strict=True) if q == k and not h]) for k in (0, 1))
    model = QualityModel(dictionaries, weights, share)
    if min((labels == 0).sum(), (labels == 1).sum()) < 2:
        return model
    measures = model.measure([t for t, h in zip(texts, halves, strict=True) if h])
    target = labels[halves == 1]
    shrink = PENALTY * np.diag([0, 1, 1])
    for _ in range(100):
        guess = 1 / (1 + np.exp(-np.clip(measures @ weights, -50, 50)))
        slope = measures.T @ ((guess * (1 - guess))[:, None] * measures) + shrink + 1e-9 * np.eye(3)
        step = np.linalg.solve(slope, measures.T @ (target - guess) - shrink @ weights)
        weights = weights + step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    # The sample may hold more of one label than its share.
    weights[0] += _log_odds(share) - _log_odds(target.mean())
    return QualityModel(dictionaries, weights, share)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[list[bytes], np.ndarray, float]:
    """Up to SAMPLE_DOCUMENTS texts of each label, chosen by a hash of the id.

    Returns the texts, their labels and the share of label 1 among all labels.
    """
    usable = docs.where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES)).select("doc_id", "text")
    texts, found = [], []
    for value in (0, 1):
        ids = labels.where(F.col(label) == value).select("doc_id").distinct()
        # Twice as many ids as needed, as some name no usable document.
        chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE_DOCUMENTS)
        rows = usable.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCUMENTS)
        own = [row.text.encode() for row in rows.collect()]
        texts += own
        found += [value] * len(own)
    good, known = labels.where(F.col(label).isin(0, 1)).agg(F.count_if(F.col(label) == 1), F.count("*")).first()
    return texts, np.array(found), (good + 1) / (known + 2)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.get()
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch.column("text")]
            score = pa.array(model.score(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), score], ["row", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``row`` (the input columns) and ``score``, the probability of label 1.

    Null texts count as empty; an empty text scores the share of label 1.
    """
    shared = Shared(docs.sparkSession, model)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_score(shared), schema)
