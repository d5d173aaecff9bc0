"""Text quality scores from naive Bayes scaled linear models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table_path

SLOTS = 1 << 18
THRESHOLD = 0.3
MAX_TRAINING_TEXTS = 6000


def grams(text: str | None) -> np.ndarray:
    """Slots of the distinct byte trigrams of the whole text."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(raw) < 3:
        return np.empty(0, np.int32)
    code = raw[:-2].astype(np.uint32) << 16
    code |= raw[1:-1].astype(np.uint32) << 8
    code |= raw[2:]
    code *= np.uint32(2654435761)
    return np.unique(code >> np.uint32(14)).astype(np.int32)


@dataclass
class QualityModel:
    """Weights per gram slot, a bias, and the slope and offset that turn a
    margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / np.sqrt(max(1, len(slots))) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams(text)) + self.offset, -30, 30))))


def _dual_descent(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """The hinge-loss fit over log-count-ratio features of unit-scaled
    indicators, by coordinate descent on the dual."""
    rng = np.random.default_rng(3)
    scale = [1 / np.sqrt(max(1, len(r))) for r in rows]
    square = np.array([((ratio[r] * s) ** 2).sum() + 1 for r, s in zip(rows, scale)])
    alpha, w, bias = np.zeros(len(rows)), np.zeros(SLOTS), 0.0
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            r = rows[i]
            v = ratio[r] * scale[i]
            gradient = y[i] * (w[r] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), cost)
            if step := (new - alpha[i]) * y[i]:
                alpha[i] = new
                w[r] += step * v
                bias += step
    return w * ratio, bias


def _probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-back margins."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (theta - [1, 0])), -2, 2)
    return max(float(theta[0]), 1e-3), float(theta[1])


def fit_quality(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fits a model to the grams and labels of some texts.  Without both
    classes every text gets the share of good ones (0.5 if there are none)."""
    good = np.asarray(good, bool)
    if not good.any() or good.all():
        share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
        return QualityModel(np.zeros(SLOTS), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, SLOTS))
    for r, g in zip(rows, good):
        counts[int(g), r] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    y = np.where(good, 1.0, -1.0)
    back = np.arange(len(rows)) % 5 == 0
    if len(set(good[back])) == 2 and len(set(good[~back])) == 2:
        w, b = _dual_descent([r for r, h in zip(rows, back) if not h], y[~back], ratio, cost, rounds)
        part = QualityModel(w, b, 1, 0)
        slope, offset = _probability(np.array([part.margin(r) for r, h in zip(rows, back) if h]), good[back])
    else:
        slope, offset = 1.0, 0.0
    w, b = _dual_descent(rows, y, ratio, cost, rounds)
    return QualityModel(w.astype(np.float32), b, slope, offset)


def train_quality(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> QualityModel:
    """Fits on up to ``max_texts`` labelled documents, those first in hash
    order.  ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); rows
    with a null label are left out, and of several labels the best counts."""
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([grams(t.as_py()) for t in b.column(2)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), found], ["doc_id", "quality", "slots"])

    # At most max_texts pairs of numbers are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    rows = texts.mapInArrow(slots, "doc_id long, quality int, slots array<int>").toArrow().sort_by("doc_id")
    slots = rows.column("slots").combine_chunks()
    bounds, flat = slots.offsets.to_numpy(), slots.values.to_numpy()
    return fit_quality([flat[a:b] for a, b in zip(bounds, bounds[1:])], rows.column("quality").to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with ``quality_score`` (0 to 1, higher is better)
    and ``quality_ok`` (score >= ``threshold``).  Whole texts are read; null
    and empty ones get the score of a text without grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score)

    free = [f"{n}_" * (n in docs.columns) or n for n in ("quality_score", "quality_ok")]
    out = docs.withColumn(free[0], score(F.col("text")))
    return out.withColumn(free[1], F.col(free[0]) >= threshold)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document.  One labelled document in five, chosen
    by a checksum of its id, is kept out of training for measuring."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    model = train_quality(docs, labels.filter(~_held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
        F.col("quality_ok").cast("int").alias("predicted"),
    )
