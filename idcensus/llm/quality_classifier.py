"""Quality scores from a support vector machine over naive Bayes features.

Features are indicators of byte trigrams, hashed into a fixed space, each
scaled by the log ratio of its frequencies in the two classes (Wang and
Manning, "Baselines and Bigrams", ACL 2012). A linear hinge-loss model is
fitted by dual coordinate descent (Hsieh et al., ICML 2008), and its margins are
turned into probabilities by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idcensus.llm.corpus import held_out

FEATURES = 1 << 18
SAMPLE_ROWS = 6_000
EPOCHS = 15
COST = 1.0
# Bytes turned into features at once, which bounds memory for long texts.
BLOCK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the trigrams in the whole text; none for an empty or null one."""
    data = np.frombuffer(("\n" + text + "\n").encode() if text else b"", np.uint8).astype(np.uint32)
    found = np.zeros(FEATURES, bool)
    for at in range(0, max(data.size - 2, 0), BLOCK):
        part = data[at:at + BLOCK + 2]
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        found[grams * np.uint32(2654435761) >> np.uint32(14)] = True
    return np.flatnonzero(found).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> tuple[np.ndarray, float, float]:
    """Weights per feature, and slope and offset of the curve over the margins.

    ``labels`` are 0 or 1. A fifth of the rows is kept for the curve. With one
    class only, or none, every text gets that class's smoothed share.
    """
    good = labels == 1
    if good.all() or not good.any():
        share = (good.sum() + 1) / (good.size + 2)
        return np.zeros(FEATURES, np.float32), 0.0, float(np.log(share / (1 - share)))
    order = np.random.default_rng(seed).permutation(len(rows))
    curve, train = order[:len(rows) // 5], order[len(rows) // 5:]
    counts = np.ones((2, FEATURES))
    for i in train:
        counts[labels[i], rows[i]] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratio = np.log(shares[1] / shares[0])

    weights, duals, sign = np.zeros(FEATURES), np.zeros(len(rows)), np.where(good, 1.0, -1.0)
    values = [ratio[r] / np.sqrt(max(r.size, 1)) for r in rows]
    squares = [max(v @ v, 1e-12) for v in values]
    for epoch in range(EPOCHS):
        for i in np.random.default_rng([seed, epoch]).permutation(train):
            gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
            dual = min(max(duals[i] - gradient / squares[i], 0.0), COST)
            weights[rows[i]] += (dual - duals[i]) * sign[i] * values[i]
            duals[i] = dual
    weights *= ratio

    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(rows[i].size, 1)) for i in curve])
    target, slope, offset = labels[curve], 1.0, 0.0
    for _ in range(50):  # Newton steps for a logistic curve, held back by a small prior
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        x, w = np.stack([margins, np.ones_like(margins)]), p * (1 - p)
        step = np.linalg.solve(x * w @ x.T + 0.1 * np.eye(2), x @ (target - p) - 0.1 * np.array([slope - 1, offset]))
        slope, offset = slope + step[0], offset + step[1]
    return weights.astype(np.float32), float(slope), float(offset)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float, float]:
    """Fit on at most ``sample_rows`` labelled documents, those whose ids hash lowest.

    Documents held out by ``held_out(5, 0)`` are never used.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(5, 0))
    picked = usable.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    # Of repeated ids one text counts, so that no more rows than labels are left.
    rows = rows.groupBy("doc_id", "_label").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["_label"],
                                "found": [features(t).tobytes() for t in batch["text"]]})

    found = rows.select("doc_id", "text", F.col("_label").cast("int")).mapInPandas(
        run, "doc_id bigint, label int, found binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["found"])))
    return fit([np.frombuffer(r["found"], np.int32) for r in found], np.array([r["label"] for r in found], int))


def quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Column:
    """A column for frames with ``text``: the probability that the whole text is of quality 1.

    Learns from ``labels`` (``doc_id``, ``quality``) and the texts of ``docs``. Null
    and empty texts get the score of a text without features. Very long texts are read
    whole, an empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample_rows))

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, slope, offset = shared.value
        for batch in batches:
            margins = np.array([weights[f].sum(dtype=float) / np.sqrt(max(f.size, 1)) for f in map(features, batch)])
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))))

    return predict("text")


def score(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out`` (never used for fitting) and ``score`` of every row; repeated rows stay."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out(5, 0).alias("held_out"),
                       quality(docs, labels, sample_rows).alias("score"))
