"""A document quality classifier trained by co-training.

Two logistic classifiers look at different views of a document: one at its
content, as frequencies of hashed letter pairs, the other at what is known about
it as a page: its source and language, its size and how it is laid out in lines.
They start from the labelled documents. In each round, each labels the unlabelled
documents it is surest of, and the other learns from them too. In the end both are
calibrated on labelled documents that neither learned from, and combined.

The classifiers are fitted on the driver on bounded samples of features, and then
score every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled and unlabelled documents the classifiers are fitted on, at most; chosen by a hash of their key.
MOST_LABELLED, MOST_UNLABELLED = 5000, 5000
PAIR_FEATURES, NAME_FEATURES = 1024, 64
ROUNDS, SHARE_PER_ROUND = 4, 0.1
#: Bytes turned into features at a time; a longer text is taken on its own.
CHUNK_BYTES = 1 << 20
#: Documents whose features are scaled at a time while fitting, so that no second copy of all is held.
CHUNK_ROWS = 512


class Classifier(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]


class Views(NamedTuple):
    """The two classifiers, and the weights of their log-odds and a constant in the final one."""

    content: Classifier
    page: Classifier
    combine: np.ndarray

    def quality(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        both = np.stack([self.content.log_odds(content), self.page.log_odds(page), np.ones(len(content))], axis=1)
        return 1 / (1 + np.exp(-np.clip(both @ self.combine, -500, 500)))


def _chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[i : i + CHUNK_ROWS] for i in range(0, len(rows), CHUNK_ROWS)]


def logistic(
    features: np.ndarray, good: np.ndarray, penalty: float, rounds: int = 25, mean: np.ndarray = 0, scale: np.ndarray = 1
) -> np.ndarray:
    """Weights and a constant of a logistic regression with equal weight for both classes, by Newton's method.

    A row of ``features`` counts where ``good`` isn't negative, less ``mean`` and divided by ``scale``.
    """
    rows = np.flatnonzero(good >= 0)
    share = good[rows].mean()
    weights = np.zeros(features.shape[1] + 1)
    keep = np.append(np.full(features.shape[1], penalty), 1e-6)
    for _ in range(rounds):
        slope, curve = keep * weights, np.diag(keep)
        for some in _chunks(rows):
            x = np.column_stack([(features[some] - mean) / scale, np.ones(len(some))])
            balance = np.where(good[some] > 0.5, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (balance * (p - good[some]))
            curve += (x * (balance * p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _fit(features: np.ndarray, good: np.ndarray) -> Classifier:
    """Fit on the rows that ``good`` isn't negative for."""
    rows, columns = np.flatnonzero(good >= 0), range(0, features.shape[1], 64)
    mean = np.concatenate([features[rows, i : i + 64].mean(axis=0) for i in columns])
    scale = np.concatenate([features[rows, i : i + 64].std(axis=0) for i in columns]) + 1e-3
    return Classifier(mean, scale, logistic(features, good, penalty=10.0, rounds=8, mean=mean, scale=scale))


def _log_odds(model: Classifier, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.log_odds(features[some]) for some in _chunks(rows))])


def co_train(content: np.ndarray, page: np.ndarray, label: np.ndarray) -> Views:
    """Fit on the two views' features; ``label`` is 1 for good, 0 for bad and -1 for unlabelled rows."""
    views, labelled = (content, page), np.flatnonzero(label >= 0)
    settle, learn = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    taught = [np.where(np.isin(np.arange(len(label)), learn), label, -1) for _ in views]
    for left in range(ROUNDS, -1, -1):
        models = [_fit(view, t) for view, t in zip(views, taught)]
        if not left:
            break
        for i, (model, view) in enumerate(zip(models, views)):
            other = taught[1 - i]
            free = np.flatnonzero((label < 0) & (other < 0))
            sure = _log_odds(model, view, free)
            # As many of each class as the labels have, the surest first, and none it is unsure of.
            n = SHARE_PER_ROUND * len(free)
            good = label[learn].mean() if len(learn) else 0.5
            order = np.argsort(sure)
            low, high = order[: int(n * (1 - good))], order[len(order) - int(n * good) :]
            other[free[low[sure[low] < -2]]] = 0
            other[free[high[sure[high] > 2]]] = 1
    odds = np.stack([_log_odds(m, v, settle) for m, v in zip(models, views)], axis=1)
    return Views(*models, logistic(odds, label[settle], penalty=0.1))


def page_features(names: list[str], sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Size, lines and line length on a logarithmic scale, and the hashed source and language."""
    out = np.zeros((len(sizes), 3 + NAME_FEATURES), np.float32)
    out[:, 0], out[:, 1], out[:, 2] = np.log1p(sizes), np.log1p(lines), np.log1p(sizes / (lines + 1))
    for i, name in enumerate(names):
        for part in name.split("\n"):
            out[i, 3 + sum(b * 31**j for j, b in enumerate(part.encode())) % NAME_FEATURES] += 1
    return out


def features(texts: pa.Array, names: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, content view and page view, for some texts at a time."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, 8 * texts.offset) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        part, sizes = data[offsets[at] : offsets[to]], np.diff(offsets[at : to + 1])
        owner = np.repeat(np.arange(to - at), sizes)
        pairs = (part[:-1].astype(np.int64) * 167 + part[1:]) * 2654435761 % (1 << 32) >> 22
        within = owner[:-1] == owner[1:]
        counts = np.bincount((owner[:-1] * PAIR_FEATURES + pairs)[within], minlength=(to - at) * PAIR_FEATURES)
        shares = counts.reshape(-1, PAIR_FEATURES) / np.maximum(sizes - 1, 1)[:, None]
        lines = np.bincount(owner[part == 10], minlength=to - at)
        yield at, np.sqrt(shares).astype(np.float32), page_features(names[at:to], sizes, lines)
        at = to


def _names(batch: pa.RecordBatch) -> list[str]:
    return [f"s:{s}\nl:{x}" for s, x in zip(*(batch.column(c).to_pylist() for c in ("source", "lang")))]


def train(docs: DataFrame, labels: DataFrame) -> Views | None:
    """Fit on ``docs`` (``doc_id, text, source, lang``) and ``labels`` (``doc_id, quality`` of 0 or 1).

    None if the sample lacks one of the two classes: there is nothing to learn then.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    order = F.xxhash64(F.lit(13), "doc_id")
    rest = docs.select("doc_id").join(known, "doc_id", "left_anti").select("doc_id", F.lit(-1).alias("quality"))
    # Bounded by the limits, the chosen ids are sent to the texts.
    chosen = known.orderBy(order).limit(MOST_LABELLED).unionByName(rest.orderBy(order).limit(MOST_UNLABELLED))
    sample = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")

    def as_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content, page in features(batch.column("text"), _names(batch)):
                rows = batch.slice(first, len(content))
                vectors = [pa.array(list(map(np.ndarray.tobytes, view)), pa.binary()) for view in (content, page)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("quality").cast(pa.int32()), *vectors],
                    ["doc_id", "quality", "content", "page"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(as_features, f"doc_id {id_type}, quality int, content binary, page binary").toArrow()
    order = pc.sort_indices(found, sort_keys=[("doc_id", "ascending")]).to_numpy()
    label = found.column("quality").to_numpy()[order]
    if not ((label == 0).sum() >= 8 and (label == 1).sum() >= 8):
        return None
    content, page = (
        np.zeros((len(label), width), np.float32) for width in (PAIR_FEATURES, 3 + NAME_FEATURES)
    )
    place = np.argsort(order)
    for c, view in (("content", content), ("page", page)):
        for i, vector in zip(place, found.column(c)):
            view[i] = np.frombuffer(vector.as_buffer(), np.float32)
    # Freed before fitting, which takes memory too.
    del found, vector
    return co_train(content, page, label)


def score_quality(docs: DataFrame, views: Views | None) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; below 0.5 a document is bad.

    Null text counts as empty, and a null source or language as one of its own. Rows
    and other columns pass through; a column named ``quality_score`` is replaced.
    Without a classifier every document scores 1.
    """
    docs = docs.drop("quality_score")
    if views is None:
        return docs.withColumn("quality_score", F.lit(1.0))
    shared, names = docs.sparkSession.sparkContext.broadcast(views), docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content, page in features(batch.column("text"), _names(batch)):
                rows = batch.slice(first, len(content))
                scores = pa.array(shared.value.quality(content, page).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*names, "quality_score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())]))
