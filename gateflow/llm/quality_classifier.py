"""Quality scores from a support vector machine on naive Bayes features.

Features are indicators of n-grams.  Each is scaled by the logarithm of how much
likelier it is in good documents than in bad ones, and a linear model with hinge
loss is fitted on them by dual coordinate descent.

N-grams are taken of the text's shape, which is alike in all languages: letters
of one case are one symbol, digits another, and marks stand for themselves.  A
second sequence marks the words that repeat the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.tables import read_text_table

BITS = 16  # n-grams are hashed to this many bits
LONGEST = 5  # symbols in the longest n-gram


def _shapes() -> np.ndarray:
    shape = np.arange(256, dtype=np.uint32)
    shape[ord("a") : ord("z") + 1] = shape[128:] = ord("a")
    shape[ord("A") : ord("Z") + 1] = ord("A")
    shape[ord("0") : ord("9") + 1] = ord("0")
    return shape


_SHAPE = _shapes()


def features(text: str) -> np.ndarray:
    """Hashed n-grams that a text holds, each once, ascending."""
    data = text.encode()
    present = np.zeros(1 << BITS, bool)
    symbols = _SHAPE[np.frombuffer(data, np.uint8)]
    grams = np.zeros(len(symbols) + 1, np.uint32)
    for n in range(1, LONGEST + 1):
        if len(symbols) < n:
            break
        grams = grams[:-1] * np.uint32(257) + symbols[n - 1 :] + np.uint32(1)
        present[grams * np.uint32(2654435761) >> np.uint32(32 - BITS)] = True
    words = data.split()
    run = longest = 0
    for a, b in zip(words, words[1:], strict=False):
        run = run + 1 if a == b else 0
        longest = max(longest, run)
    present[: min(longest, LONGEST)] = True
    return np.flatnonzero(present).astype(np.uint16)


@dataclass
class QualityModel:
    weights: np.ndarray  # of each n-gram, the naive Bayes scale included
    bias: float
    slope: float  # from margins to log odds
    offset: float

    def score(self, text: str) -> float:
        """Probability that a text is good."""
        margin = self.weights[features(text)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, by dual coordinate descent."""
    weights, bias = np.zeros(len(scale)), 0.0
    dual = np.zeros(len(rows))
    values = [scale[r] for r in rows]
    norms = np.array([(v * v).sum() + 1 for v in values])
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            slack = signs[i] * ((weights[rows[i]] * values[i]).sum() + bias) - 1
            new = min(max(dual[i] - slack / norms[i], 0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * scale, bias


def _log_odds(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    a = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        slope = x.T @ (p - good) + 1e-3 * a
        a -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(a[0]), float(a[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 0.1, passes: int = 10) -> QualityModel:
    """Fit a model to labelled documents' features.

    A fifth of them only sets the curve from margins to probabilities.  With
    fewer than ten documents of a class, every score is the share of good ones.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    if min(good.sum(), (~good).sum()) < 10:
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, 1 << BITS))
    aside = np.arange(len(rows)) % 5 == 0
    used = np.flatnonzero(~aside)
    for i in used:
        counts[int(good[i]), rows[i]] += 1
    n_bad, n_good = (~good[used]).sum(), good[used].sum()
    scale = np.log(counts[1] / (n_good + 2)) - np.log(counts[0] / (n_bad + 2))
    weights, bias = _descend([rows[i] for i in used], np.where(good[used], 1, -1), scale, cost, passes)
    margins = np.array([weights[rows[i]].sum() + bias for i in np.flatnonzero(aside)])
    return QualityModel(weights, bias, *_log_odds(margins, good[aside]))


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> QualityModel:
    """Train on at most ``most`` labelled documents, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``.
    The bound keeps the ids small enough to broadcast and the features (128 KB
    a document at most) small enough for one machine.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [features(t or "").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(data, pa.binary())], ["doc_id", "quality", "features"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(describe, f"doc_id {id_type}, quality int, features binary").toArrow().sort_by([("doc_id", "ascending"), ("features", "ascending")])
    return fit([np.frombuffer(x, np.uint16) for x in found["features"].to_pylist()], np.array(found["quality"].to_pylist(), dtype=int) == 1)


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """All columns of ``docs``, and the probability that ``text`` is good.

    ``name`` is the new column's name; a column of ``docs`` that has it is
    replaced.  A null text counts as empty.
    """
    docs = docs.drop(name)
    schema = docs.select("*").schema
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t or "") for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, name])

    return docs.mapInArrow(score, schema.add(name, "double"))


def in_held_out_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is never learnt from: the checksum of its id is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def quality_scores_job(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fold."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_text_table(spark, folder, "labels").filter(~in_held_out_fold()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
