"""Score text quality with random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector; its word vector is the sum of the
index vectors seen around it in labelled texts. A document is the mean of its word
vectors, which a two-layer network turns into a probability whose temperature is set on
labelled texts that the network did not train on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 48
NONZERO = 4
REACH = 2
# Tokens with a vector of their own; rarer ones share the vector of their shape.
VOCABULARY = 20_000
# Labelled texts that word vectors and network learn from, at most about this many.
LABELLED_TEXTS = 6_000
HIDDEN = 24
AGAIN = " again"

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SLICE = 1_000_000


def _shape(token: str) -> str:
    """The name that rare tokens of one appearance share; no token looks like it."""
    if token.isalpha():
        return " lower" if token.islower() else " upper" if token.isupper() and len(token) > 1 else " title" if token.istitle() else " mixed case"
    return " number" if token.isdigit() else " code" if token.isalnum() or "_" in token else f" symbols {token[0]}{min(len(token), 3)}"


def _tokens(texts, names: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all texts, one after another, and tokens per text; extends ``names``.

    A token equal to the one before it becomes ``AGAIN``, so stuttering texts stand out.
    """
    again = names.setdefault(AGAIN, len(names))
    rows = [[names.setdefault(t, len(names)) for t in _TOKEN.findall(text)] if text else [] for text in texts]
    ids, per_text = np.array([n for row in rows for n in row], np.int64), np.array([len(row) for row in rows], np.int64)
    repeated = np.concatenate([[False], ids[1:] == ids[:-1]])[: len(ids)]
    repeated[(np.cumsum(per_text) - per_text)[per_text > 0]] = False
    return np.where(repeated, again, ids), per_text


def _slices(texts) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text if isinstance(text, str) else None)
        size += len(part[-1] or "")
        if size >= _SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def index_vectors(tokens: list[str]) -> np.ndarray:
    """Sparse vectors of a few ones and minus ones, fixed by each token's spelling."""
    vectors = np.zeros((len(tokens), DIMENSIONS), np.float32)
    seeds = np.array([zlib.crc32(t.encode()) for t in tokens], np.uint64)
    for part in range(NONZERO):
        mixed = (seeds + np.uint64(part + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        vectors[np.arange(len(tokens)), (mixed >> np.uint64(1)) % np.uint64(DIMENSIONS)] += np.where(mixed & np.uint64(1), 1, -1)
    return vectors


def learn_word_vectors(texts: DataFrame, vocabulary: int = VOCABULARY) -> dict[str, np.ndarray]:
    """Word vectors of unit length for the most frequent tokens and shapes of a ``text`` column."""

    def contexts(batches):
        for batch in batches:
            for part in _slices(batch.column("text").to_pylist()):
                names: dict[str, int] = {}
                ids, per_text = _tokens(part, names)
                if not len(ids):
                    continue
                index, text = index_vectors(list(names)), np.repeat(np.arange(len(part)), per_text)
                around = np.zeros((len(ids), DIMENSIONS), np.float32)
                for step in range(1, REACH + 1):
                    same = (text[step:] == text[:-step])[:, None]
                    around[step:] += index[ids[:-step]] * same
                    around[:-step] += index[ids[step:]] * same
                order = np.argsort(ids, kind="stable")
                count = np.bincount(ids, minlength=len(names))
                seen = np.flatnonzero(count)
                count, words = count[seen], np.array(list(names), object)[seen].tolist()
                total = np.add.reduceat(around[order], np.cumsum(count) - count)
                yield pa.RecordBatch.from_pydict(
                    {
                        "token": words + [w if w == AGAIN else _shape(w) for w in words],
                        "n": np.concatenate([count, count]),
                        "context": pa.array(list(np.concatenate([total, total])), pa.list_(pa.float32())),
                    }
                )

    seen = texts.select("text").mapInArrow(contexts, "token string, n bigint, context array<float>")
    summed = F.array(*[F.sum(F.get("context", F.lit(i))) for i in range(DIMENSIONS)])
    rows = seen.groupBy("token").agg(F.sum("n").alias("n"), summed.alias("context")).where("n > 1")
    rows = rows.orderBy(F.desc("n"), "token").limit(vocabulary).collect()
    return {r["token"]: _unit(np.array(r["context"], np.float32)) for r in rows}


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.linalg.norm(vector)), 1e-6)


def pool(texts: list[str | None], vectors: dict[str, np.ndarray]) -> np.ndarray:
    """Mean word vector of each text; zeros without tokens."""
    names: dict[str, int] = {}
    ids, per_text = _tokens(texts, names)
    nothing = np.zeros(DIMENSIONS, np.float32)
    own = np.array([v if (v := vectors.get(t)) is not None else vectors.get(_shape(t), nothing) for t in names], np.float32)
    pooled = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(ids):
        filled = np.flatnonzero(per_text)
        pooled[filled] = np.add.reduceat(own[ids], (np.cumsum(per_text) - per_text)[filled]) / per_text[filled, None]
    return pooled


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, scaling, network weights and temperature."""

    vectors: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        return np.tanh((pooled - self.centre) / self.spread @ first + bias) @ second + last

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.logits(pool(texts, self.vectors)) / self.temperature)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3):
    """Weights of a two-layer network by Adam on the logistic loss."""
    rng = np.random.default_rng(5)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), min(256, len(x)))
        hidden = np.tanh(x[rows] @ weights[0] + weights[1])
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[rows]) / len(rows)
        back = error[:, None] * weights[2] * (1 - hidden**2)
        for i, slope in enumerate((x[rows].T @ back + decay * weights[0], back.sum(0), hidden.T @ error + decay * weights[2], error.sum())):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3])


def train_quality(docs: DataFrame, labels: DataFrame, texts: int = LABELLED_TEXTS) -> QualityModel:
    """Learn from ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label`` 0 or 1).

    Uses about ``texts`` labelled documents, chosen by a hash of their id, or all if there
    are fewer; a fifth of them only sets the temperature. Rows without a label are ignored.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    share = min(1.0, texts / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    vectors = learn_word_vectors(sample)

    def pooled(batches):
        for batch in (b for b in batches if len(b)):
            x = np.concatenate([pool(part, vectors) for part in _slices(batch["text"])])
            yield pd.DataFrame({"label": batch["label"], "x": list(x)})

    rows = sample.select("text", "label").mapInPandas(pooled, "label double, x array<float>").toPandas()
    if rows.empty:
        rows = pd.DataFrame({"label": [0.0, 1.0], "x": [np.zeros(DIMENSIONS)] * 2})
    x, y = np.array(rows["x"].tolist(), np.float64), rows["label"].to_numpy(np.float64)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    aside = np.arange(len(x)) % 5 == 4
    model = QualityModel(vectors, centre, spread, _fit((x[~aside] - centre) / spread, y[~aside]), 1.0)
    logits, truth = (model.logits(x[aside]), y[aside]) if aside.any() else (model.logits(x), y)
    losses = {t: -np.mean(np.log(_sigmoid(np.where(truth == 1, logits, -logits) / t) + 1e-12)) for t in np.geomspace(0.1, 8, 60)}
    return QualityModel(vectors, centre, spread, model.weights, float(min(losses, key=losses.get)))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is of good quality; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(model.scores(part) for part in _slices(texts))]))

    return score(text)
