"""A quality classifier: a Gaussian kernel over document statistics, approximated by random features.

Each text becomes a few statistics.  Random cosines of them stand in for the
kernel, so the ridge fit needs only sums over the labelled rows, which each
partition takes for itself.  Isotonic regression on labels kept out of that fit
turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import blobs, ids_and_texts
from tidemill.session import materialize

#: Documents that score less are not worth keeping.
KEEP_SCORE = 0.3
#: Random features, the ridge penalty per labelled row, the seed of the features, labelled rows per partial sum.
FEATURES, PENALTY, SEED, SUM_ROWS = 256, 1e-4, 7, 50_000
#: Every so many labelled rows, by a hash, one calibrates instead of fitting.
CALIBRATED = 4
#: Fitted values are pooled into steps of this width before calibration.
STEP = 0.002
UPPER = np.array([65 <= b <= 90 for b in range(256)])
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
DIGIT = np.array([48 <= b <= 57 for b in range(256)])
STOP = np.isin(np.arange(256), list(b".,;:'\"?-"))
SPACE = np.isin(np.arange(256), list(b" \t\n\r"))


def statistics(text: bytes) -> list[float]:
    """What a text looks like, whatever it says: sizes, kinds of characters, repetition.

    An empty text has zeros throughout.
    """
    if not text:
        return [0.0] * N_STATISTICS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = len(text)
    words, lines = text.split(), text.split(b"\n")
    distinct = set(words)
    odd = counts[~(LETTER | DIGIT | STOP | SPACE)]
    w = max(1, len(words))
    return [
        np.log1p(n),
        np.log1p(len(words)),
        n / w if w else 0.0,
        counts[UPPER].sum() / n,
        counts[DIGIT].sum() / n,
        counts[STOP].sum() / n,
        odd.sum() / n,
        odd.max() / n,
        counts[ord("!")] / n,
        counts[128:].sum() / n,
        # Distinct words grow more slowly than words; this is level for ordinary prose of any length.
        np.log1p(len(distinct)) / np.log1p(w),
        1 - len(set(lines)) / len(lines),
        len(lines) / w,
        sum(map(bytes.isupper, distinct)) / w,
        max(map(len, distinct), default=0) ** 0.5,
    ]


N_STATISTICS = 15


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def values(self, stats: np.ndarray) -> np.ndarray:
        return random_features((stats - self.mean) / self.scale) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.values(stats), *self.knots)


def random_features(x: np.ndarray) -> np.ndarray:
    """Cosines whose products average to exp(-|x - y|^2 / (2 d)), and a constant."""
    rng = np.random.default_rng(SEED)
    d = x.shape[1]
    w, b = rng.normal(size=(d, FEATURES)) / np.sqrt(d), rng.uniform(0, 2 * np.pi, FEATURES)
    return np.c_[np.sqrt(2 / FEATURES) * np.cos(np.clip(x, -8, 8) @ w + b), np.ones(len(x))]


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising line nearest to ``y`` over ascending ``x``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for a, b, w in zip(x, y, weight, strict=True):
        pools.append([a * w, b * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last, strict=True)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([statistics(t) for t in blobs(batch["text"])], pa.list_(pa.float64()))], ["doc_id", "stats"])

    return ids_and_texts(docs).mapInArrow(measure, "doc_id long, stats array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def fitted_model(stats: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model of ``labels`` (doc_id, label 0 or 1) by the documents' statistics; None without any label of a document.

    Null labels count as none; a document labelled twice is good if either label says so.
    """
    own = labels.where("label is not null").groupBy("doc_id").agg(F.max(F.col("label").cast("double")).alias("label"))
    rows = stats.join(own, "doc_id").select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATED)) == 0).alias("kept"))
    moments = rows.agg(F.count("*"), *(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS))).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[1 : 1 + N_STATISTICS]), np.array(moments[1 + N_STATISTICS :])
    scale[scale < 1e-9] = 1.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = random_features((_matrix(batch["stats"]) - mean) / scale)
            total += z.T @ np.c_[z, batch["label"].to_numpy()]
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "sums"])

    partial = rows.where("not kept").coalesce(max(1, moments[0] // SUM_ROWS)).mapInArrow(add_up, "i int, sums array<double>")
    summed = partial.groupBy("i").applyInPandas(lambda g: g.iloc[:1].assign(sums=[np.sum(g["sums"].tolist(), axis=0)]), "i int, sums array<double>")
    total = np.array([r.sums for r in summed.orderBy("i").collect()])
    if not len(total):
        return None
    n = max(1.0, total[-1, -2])
    weights = np.linalg.solve(total[:, :-1] + PENALTY * n * np.eye(len(total)), total[:, -1])
    raw = QualityModel(mean, scale, weights, (np.zeros(1), np.zeros(1)))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(raw.values(_matrix(batch["stats"]))), batch["label"]], ["value", "label"])

    pooled = rows.where("kept").mapInArrow(value, "value double, label double").groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "value")) / STEP).alias("step"))
    steps = sorted(pooled.agg(F.avg("value"), F.avg("label"), F.count("*")).collect())
    if not steps:
        return QualityModel(mean, scale, weights, (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    _, x, y, w = np.array(steps, float).T
    return QualityModel(mean, scale, weights, isotonic(x, y, w))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and a score from 0 to 1 of every whole text: how likely its label is 1.

    A null text counts as empty and is scored by its statistics, like any
    other; repeated rows each get a row.  Without labels every score is 0.5.
    """
    stats = materialize(document_statistics(docs))
    model = fitted_model(stats, labels)
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(model.scores(_matrix(batch["stats"])))], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")


def worth_keeping(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs``, as they are, whose text scores at least ``least``; all of them without labels."""
    model = fitted_model(materialize(document_statistics(docs)), labels)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(np.array([statistics(t) for t in blobs(batch["text"])]).reshape(-1, N_STATISTICS))
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
