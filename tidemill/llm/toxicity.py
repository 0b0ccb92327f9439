"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody has confirmed that a text is harmless, so the classifier minimises the
non-negative positive-unlabelled risk: the unlabelled texts count as harmless,
less the share of toxic ones that they must hold by the class prior, and that
difference is never driven below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import Memo, blobs, ids_and_texts

#: Documents that score at least this much count as toxic.
TOXIC_SCORE = 0.7
#: Words are hashed to so many features.
BUCKETS = 1 << 20
#: The classifier is fitted on about so many toxic and so many unlabelled whole documents at most.
POSITIVES, UNLABELLED = 8_000, 16_000
#: Lengths of the beginnings, in bytes, that tell related words, and how many words make a shared beginning remarkable.
STEMS, SHARED = (5, 6, 7, 8), (2, 4)
#: A feature must be in so many toxic documents, and so many times as frequent there as in all text.
LEAST_DOCUMENTS, LEAST_LIFT = 4, 5
STEPS, RATE, PENALTY = 400, 0.05, 2e-4
SIGNS = bytes(b for b in range(128) if not chr(b).isalpha())


def _buckets(word: bytes) -> tuple[int, ...]:
    """The features of a word: itself without the signs around it, and its first bytes, as its relatives share them."""
    bare = word.lower().strip(SIGNS)
    return (crc32(bare + b" ") % BUCKETS, *(crc32(bare[:n]) % BUCKETS for n in STEMS if len(bare) >= n)) if bare else ()


def _shared(own: np.ndarray, n: int) -> np.ndarray:
    """The features that say that ``n`` distinct words or more have these."""
    return (own * 31 + n) % BUCKETS


class FeatureReader:
    """The features of the distinct words of a text, and which of them several words share; only ``wanted`` ones if given."""

    def __init__(self, wanted: np.ndarray | None = None):
        self.wanted = wanted
        if wanted is not None:
            every = np.arange(BUCKETS)
            self.needed = wanted | np.logical_or.reduce([wanted[_shared(every, n)] for n in SHARED])
        self.words = Memo(self._word)

    def _word(self, word: bytes) -> bytes:
        own = _buckets(word)
        if self.wanted is not None:
            own = [f for f in own if self.needed[f]]
        return pack(f"<{len(own)}q", *own)

    def read(self, text: bytes) -> np.ndarray:
        own = np.sort(np.frombuffer(b"".join(map(self.words.__getitem__, set(text.split()))), "<i8"))
        if not len(own):
            return own
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        times, own = np.diff(np.r_[first, len(own)]), own[first]
        own = np.unique(np.concatenate([own, *(_shared(own[times >= n], n) for n in SHARED)]))
        return own if self.wanted is None else own[self.wanted[own]]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per feature, 0 for most
    bias: float

    def score(self, own: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[own].sum() + self.bias, -50, 50))))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Logistic weights of the features that minimise the non-negative positive-unlabelled risk."""
    weights = np.zeros(BUCKETS, np.float32)
    prior = min(max(prior, 1e-4), 0.95)
    if not positive or not unlabelled:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))) if positive else -5.0)
    docs = positive + unlabelled
    used, at = np.unique(np.concatenate(docs), return_inverse=True)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    is_p = np.arange(len(docs)) < len(positive)
    share = np.where(is_p, 1 / len(positive), 1 / len(unlabelled))
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        f = np.bincount(row, w[at], len(docs)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(f, -50, 50)))  # also the slope of the loss of calling a text harmless
        harmless = np.logaddexp(0, f) * share
        negative_risk = harmless[~is_p].sum() - prior * harmless[is_p].sum()
        slope = np.where(is_p, -prior * p, p) * share  # of the negative risk
        if negative_risk >= 0:
            slope = slope + np.where(is_p, prior * (p - 1), 0) * share
        else:
            slope = -slope
        g = np.r_[np.bincount(at, slope[row], len(used)), slope.sum()]
        g[:-1] += PENALTY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fitted_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on the documents that ``labels`` (doc_id, label) confirms as toxic and on unlabelled text.

    The class prior is the toxic share of the labels.  Documents are chosen by
    a hash, up to about ``POSITIVES`` and ``UNLABELLED`` of them.  Without a
    toxic label nothing scores as toxic.
    """
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max(F.col("label").cast("int")).alias("label"))
    toxic, labelled = known.agg(F.sum("label"), F.count("*")).first()
    if not toxic:
        return fit([], [], 0.0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    texts = ids_and_texts(docs)
    # About POSITIVES ids at most, so they go to the texts and no text is shuffled.
    positive = texts.join(F.broadcast(known.where((F.col("label") == 1) & (place < POSITIVES / toxic)).select("doc_id")), "doc_id", "left_semi")
    other = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < (1 << 20) * UNLABELLED / max(1, docs.count()))
    wanted = _telling_features(positive, other, toxic)
    both = [_read(x, wanted) for x in (positive, other)]
    return fit(*both, toxic / labelled)


def _document_counts(texts: DataFrame, least: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """How many of ``texts`` have each feature, 0 if fewer than ``least``; at the end, how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = FeatureReader(wanted), np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for t in blobs(batch["text"]):
                seen[reader.read(t)] += 1
            seen[-1] += batch.num_rows
        some = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(some), pa.array(seen[some])], ["feature", "n"])

    counts = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = counts.where((F.col("n") >= least) | (F.col("feature") == BUCKETS)).toPandas()
    return np.bincount(found["feature"], found["n"], BUCKETS + 1)


def _telling_features(positive: DataFrame, other: DataFrame, toxic: int) -> np.ndarray:
    """For each feature whether it is frequent enough in the toxic texts, by itself and against all text."""
    in_toxic = _document_counts(positive, min(LEAST_DOCUMENTS, 1 + toxic // 10))
    in_all = _document_counts(other, 1, in_toxic[:-1] > 0)
    return (in_toxic[:-1] > 0) & (in_toxic[:-1] / max(1, in_toxic[-1]) >= LEAST_LIFT * in_all[:-1] / max(1, in_all[-1]))


def _read(texts: DataFrame, wanted: np.ndarray) -> list[np.ndarray]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(wanted)
        for batch in batches:
            yield pa.record_batch([pa.array([reader.read(t).tobytes() for t in blobs(batch["text"])], pa.binary())], ["own"])

    return [np.frombuffer(r.own, "<i8") for r in texts.select("text").mapInArrow(read, "own binary").collect()]


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 of every whole text: how likely it is toxic.

    A null or empty text has no words and gets the score of such a text;
    repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        reader = FeatureReader(own.weights != 0)
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([own.score(reader.read(t)) for t in blobs(batch["text"])], pa.float64())], ["doc_id", "score"])

    return ids_and_texts(docs).mapInArrow(score, "doc_id long, score double")
