"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics: the mix of characters, word
lengths and repetition. Every class is a normal distribution over them, with a
covariance shrunk towards the pooled and the diagonal one. A score is the
logistic of the difference of the two log-densities (Mahalanobis distances by
cached Cholesky factors) and log-priors.

A null text counts as empty and gets a score as well. Repeated rows are each
scored. Class statistics are sums over all labelled rows, so their size is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.texts import add_from_text, read_table

# Classes of UTF-8 bytes whose shares are statistics.
_GROUPS = {0: "abcdefghijklmnopqrstuvwxyz", 1: "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2: "0123456789", 3: " ", 4: "\n", 5: ".,;:'\"-()?"}
_OTHER, _NOT_ASCII = 6, 7
_CLASS = np.full(256, _OTHER, np.uint8)
for _group, _characters in _GROUPS.items():
    _CLASS[list(_characters.encode())] = _group
_CLASS[128:] = _NOT_ASCII
N_STATISTICS = 8
#: Words of usual prose that are added to each text.
PRIOR = 30


def statistics(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics for each text."""
    out = np.zeros((len(texts), N_STATISTICS))
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        counts = np.bincount(_CLASS[data], minlength=8)
        words = text.split()
        n, letters = len(words), counts[0] + counts[1] + counts[_NOT_ASCII]
        different, pairs = len(set(words)), len(set(zip(words, words[1:], strict=False)))
        out[i] = (
            _log_share(counts[1], letters, 0.04), _log_share(counts[_OTHER], len(data), 0.002), _log_share(counts[2], len(data), 0.002),
            _log_share(counts[5], len(data), 0.03), _log_share(counts[4], n, 0.02),
            np.log((len(data) + 6 * PRIOR) / (n + PRIOR)),
            # Different words fall short of the number of words by a power of it in any prose.
            np.log((different + PRIOR) / (n + PRIOR)) + 0.1 * np.log((n + PRIOR) / PRIOR),
            np.log((pairs + PRIOR) / (n + PRIOR)),
        )
    return out


def _log_share(part: float, whole: float, usual: float) -> float:
    """A share drawn towards the usual one, so that short texts don't stand out by chance."""
    return float(np.log((part + 6 * PRIOR * usual) / (whole + 6 * PRIOR)))


@dataclass
class QualityModel:
    means: list[np.ndarray]
    factors: list[np.ndarray]  # inverse Cholesky factors of the covariances
    offsets: list[float]  # log-prior minus half the log-determinant

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        logs = [
            offset - 0.5 * (((stats - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns in `keep` and the texts' statistics; the texts themselves don't move."""
    return add_from_text(docs, {"stats": "array<double>"}, lambda: lambda texts: [statistics(texts).tolist()], keep=keep, text=text)


def fit(stats: DataFrame, label: str = "quality", shrink: float = 0.1) -> QualityModel:
    """Fit on all rows of `stats` and a label; labels other than 0 and 1 are ignored.

    A class without rows gets the pooled distribution, so its scores say nothing
    but the prior.
    """
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i, N_STATISTICS)]
    x = [F.col("stats")[i] for i in range(N_STATISTICS)]
    sums = stats.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.array(*[F.sum(c) for c in x]).alias("one"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("two")
    )
    n, one, two = np.zeros(2), np.zeros((2, N_STATISTICS)), np.zeros((2, N_STATISTICS, N_STATISTICS))
    for row in sums.collect():
        k = row["label"]
        n[k], one[k] = row["n"], row["one"]
        for (i, j), value in zip(pairs, row["two"], strict=True):
            two[k, i, j] = two[k, j, i] = value
    total = max(n.sum(), 1)
    middle = one.sum(axis=0) / total
    pooled = two.sum(axis=0) / total - np.outer(middle, middle)
    means, factors, offsets = [], [], []
    for k in (0, 1):
        weight = n[k] / (n[k] + 2 * N_STATISTICS)
        mean = one[k] / n[k] if n[k] else middle
        own = two[k] / n[k] - np.outer(mean, mean) if n[k] else pooled
        cov = weight * own + (1 - weight) * pooled
        cov = (1 - shrink) * cov + shrink * np.diag(np.diag(cov)) + 1e-3 * np.eye(N_STATISTICS)
        low = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(low))
        offsets.append(float(np.log((n[k] + 1) / (total + 2)) - np.log(np.diag(low)).sum()))
    return QualityModel(means, factors, offsets)


def add_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from `threshold` on)."""

    def work(texts):
        scores = model.score(statistics(texts))
        return [scores, (scores >= threshold).astype(np.int32)]

    return add_from_text(docs, {"score": "double", "predicted": "int"}, lambda: work, keep=keep, text=text)


def held_out(key: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(spark: SparkSession, docs: DataFrame, root: str) -> QualityModel:
    """Fit on the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out()).select("doc_id", "quality")
    return fit(with_statistics(docs, ["doc_id"]).join(labels, "doc_id"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document of the folder's `documents`."""
    docs = read_table(spark, root, "documents")
    scored = add_quality(docs, fit_on_labels(spark, docs, root), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that the classifier accepts. Only the texts go to Python, and a flag comes back."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics(texts.fillna("").tolist())) >= threshold)

    return docs.where(good(text))
