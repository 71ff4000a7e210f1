"""Toxic passages by maximum-scoring segments.

Words get log-odds of standing in toxic rather than clean documents, smoothed
by a Dirichlet prior; so do word beginnings, which stand in for inflected forms
that are too rare to count. Words that tell nothing cost a little. A linear-time scan then finds every maximal segment; a
segment counts when so high a sum is unlikely in a clean text of that length,
by the extreme-value law of such sums. The evidence of all significant
segments, calibrated on labelled documents, is the document's score.

A null or empty text has no passages and the score of no evidence. Repeated
rows are each scored.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.quality import held_out
from carbonstar.llm.texts import Memo, add_from_text, read_table, rows_from_text

_EDGES = " \"'.,;:!?#$%&*|()<>[]{}«»“”-_"


STEMS = (7, 4)


def forms(word: str) -> list[str]:
    """A word in lower case without outer punctuation, then its beginnings."""
    plain = word.lower().strip(_EDGES)
    return [plain, *(plain[:n] + "*" for n in STEMS if len(plain) > n)]


@dataclass
class ToxicityModel:
    odds: dict[str, float] = field(default_factory=dict)
    cost: float = 1.0  # of each word without odds
    decay: float = 1.0  # of the extreme-value law
    slope: float = 1.0
    start: float = -5.0  # log-odds of a document without evidence

    def word_scores(self) -> Memo:
        return Memo(lambda word: next((self.odds[f] for f in forms(word) if f in self.odds), -self.cost))

    def passages(self, text: str, scores: Memo, chance: float = 0.05) -> list[tuple[int, int, float]]:
        """Significant segments as first word, end word and log-evidence."""
        words = text.split()
        value = np.fromiter(map(scores.__getitem__, words), float, len(words))
        limit = np.log(max(len(words), 1) / chance)
        found = ((a, b, self.decay * s) for a, b, s in maximal_segments(value))
        return [(a, b, x - limit + np.log(1 / chance)) for a, b, x in found if x > limit]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.start + self.slope * evidence, -500, 500)))


def maximal_segments(value: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, sum), in linear time.

    No segment can be extended or cut to gain a higher sum, and none overlap.
    Each kept segment links to the last one before it that starts lower, so
    that merging never looks at a segment twice.
    """
    total = np.concatenate([[0.0], np.cumsum(value)])
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, link
    for i in np.flatnonzero(value > 0):
        start, end, low, high = int(i), int(i) + 1, total[i], total[i + 1]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= high:
                kept.append((start, end, low, high, j))
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(a, b, float(high - low)) for a, b, low, high, _ in kept]


def fit(labelled: DataFrame, label: str = "toxic", text: str = "text", prior: float = 0.5, gap: int = 30, vocabulary: int = 20_000) -> ToxicityModel:
    """Learn from `labelled`, a bounded set of texts with labels 0 and 1.

    A word counts once for each document that has it, but in toxic ones no more
    often than it has different following words, so that a word in many copies
    of one text doesn't look toxic. `prior` is the Dirichlet prior's count for
    each word, `gap` the number of plain words that use up one typical toxic
    word. The model keeps at most `vocabulary` words, the surest first.
    """

    def start():
        def work(batch, texts):
            clean, toxic = Counter(), Counter()
            for t, label_ in zip(texts, batch.column(label).to_pylist(), strict=True):
                words = t.split()
                if label_ not in (0, 1):
                    continue
                found = [(f, "") for f in {f for w in set(words) for f in forms(w)}]
                counts = toxic if label_ else clean
                counts.update(found)
                counts["", ""] += len(found)
                if label_:
                    pairs = set(zip(words, [*words[1:], ""], strict=True))
                    toxic.update({(f, "then " + forms(after)[0]) for w, after in pairs for f in forms(w)})
            keys = list(clean.keys() | toxic.keys())
            columns = [pa.array([k[i] for k in keys], pa.string()) for i in (0, 1)]
            columns += [pa.array([counts[k] for k in keys], pa.int64()) for counts in (clean, toxic)]
            return pa.RecordBatch.from_arrays(columns, ["word", "after", "clean", "toxic"])

        return work

    labelled = labelled.dropDuplicates([text, label])
    rows = rows_from_text(labelled, "word string, after string, clean bigint, toxic bigint", start, columns=[label], text=text)
    total = rows.where("word = '' and after = ''").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    pairs = rows.where("word != ''").groupBy("word", "after").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    documents, contexts = F.sum(F.when(F.col("after") == "", F.col("toxic"))), F.count_if(F.col("after") != "")
    counts = pairs.groupBy("word").agg(F.sum("clean").alias("clean"), F.least(documents, contexts).alias("toxic"))
    all_words = total.first()
    if not all_words or not all_words["clean"] or not all_words["toxic"]:
        return ToxicityModel()
    clean, toxic = float(all_words["clean"]), float(all_words["toxic"])
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / toxic) - F.log(in_clean / clean)
    sure = odds / F.sqrt(1 / in_toxic + 1 / in_clean)
    scored = counts.where("toxic >= 3").select("word", odds.alias("odds"), sure.alias("sure"), (in_clean / clean).alias("p"))
    chosen = scored.where("sure > 3").orderBy(F.desc("sure"), "word").limit(vocabulary).collect()
    if not chosen:
        return ToxicityModel()
    model = ToxicityModel({r["word"]: r["odds"] for r in chosen}, cost=float(np.mean([r["odds"] for r in chosen])) / gap)
    model.decay = _decay(np.array([r["odds"] for r in chosen]), np.array([r["p"] for r in chosen]), model.cost)
    seen = add_evidence(labelled, model, [label], text).where(F.col(label).isin(0, 1)).groupBy(F.round("evidence", 1).alias("x"), F.col(label).alias("y")).count().collect()
    _calibrate(model, *(np.array([float(r[c]) for r in seen]) for c in ("x", "y", "count")))
    return model


def _decay(odds: np.ndarray, chance: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(decay * score)] = 1 for words of clean texts."""
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (chance * np.exp(np.minimum(middle * odds, 600))).sum() + (1 - chance.sum()) * np.exp(-middle * cost)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 0.05)


def _calibrate(model: ToxicityModel, x: np.ndarray, y: np.ndarray, n: np.ndarray) -> None:
    """Logistic regression on the evidence, with a weak prior against extremes."""
    w = np.array([-2.0, 0.5])
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.1 * w
        w = w + np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope).clip(-2, 2)
    model.start, model.slope = float(w[0]), float(max(w[1], 1e-3))


def add_evidence(docs: DataFrame, model: ToxicityModel, keep: list[str] | None, text: str = "text") -> DataFrame:
    """Add evidence and passages (`first word:end word`, comma-joined)."""

    def start():
        scores = model.word_scores()

        def work(texts):
            found = [model.passages(t, scores) for t in texts]
            return [[float(sum(x for _, _, x in f)) for f in found], [",".join(f"{a}:{b}" for a, b, _ in f) for f in found]]

        return work

    return add_from_text(docs, {"evidence": "double", "passages": "string"}, start, keep=keep, text=text)


def add_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add score (0 to 1), predicted (1 from `threshold` on) and passages."""
    x = F.least(F.greatest(model.start + model.slope * F.col("evidence"), F.lit(-500.0)), F.lit(500.0))
    out = add_evidence(docs, model, keep, text).withColumn("score", 1 / (1 + F.exp(-x)))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("evidence")


def labelled_sample(spark: SparkSession, docs: DataFrame, root: str, sample: int = 20_000) -> DataFrame:
    """Up to `sample` labelled documents outside the held-out fifth, in the order of a hash."""
    labels = read_table(spark, root, "labels").where(~held_out() & F.col("toxic").isin(0, 1))
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document of the folder's `documents`."""
    docs = read_table(spark, root, "documents")
    scored = add_toxicity(docs, fit(labelled_sample(spark, docs, root)), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")
