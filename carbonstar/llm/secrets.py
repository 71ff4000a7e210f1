"""Secrets in texts: credential patterns, widened by a character network.

The patterns give the base spans: values assigned to a credential's name, cloud
access keys and long hexadecimal strings. Every key-like string is a candidate.
A convolutional network reads the whole of it with its surroundings. Candidates that
no pattern matches are added when their score reaches a threshold set for a wanted
recall on held-out findings. The network also learns from findings whose name is
replaced by another one, so that it knows secrets by more than the patterns' names.

A null or empty text has no spans. Repeated rows are each reported. Spans count
code points, with an exclusive end.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.char_network import CharNetwork, Training, encode
from carbonstar.llm.texts import add_from_text, read_table, rows_from_text
from carbonstar.sources.workspace import shared_dir

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Key-like strings: at least 16 characters without a break, with a digit in them.
_DIGIT, _KEY, _KEY_CHARS = re.compile(r"[0-9]"), re.compile(r"[A-Za-z0-9+/_=-]*"), frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
)
# The network reads windows of 24 characters before, 48 of the string and 8 after it; longer strings have several.
BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH = BEFORE + INSIDE + AFTER

#: Names that credentials have elsewhere, none of which the patterns know.
OTHER_NAMES = ("pwd", "auth", "credential", "bearer", "passphrase", "private", "signature", "login")
#: Those that training never sees; the threshold is set on findings under them.
UNSEEN_NAMES = OTHER_NAMES[-2:]
_NAME = re.compile(r"password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind, by start and kind."""
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    return _in_order(found)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]) if s[0] in KINDS else len(KINDS), s[2]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Every key-like string, whether or not a pattern matches it."""
    out, end = [], 0
    while m := _DIGIT.search(text, end):
        start = m.start()
        while start > end and text[start - 1] in _KEY_CHARS:
            start -= 1
        end = _KEY.match(text, m.start()).end()
        if end - start >= 16:
            out.append((start, end))
    return out


def _windows(text: str, start: int, end: int) -> list[str]:
    """The whole candidate in parts of up to INSIDE characters, each with the candidate's surroundings."""
    before, after = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[end : end + AFTER]
    return [before + text[at : min(end, at + INSIDE)].ljust(INSIDE, "\0") + after for at in range(start, end, INSIDE)]


def renamed(near: str) -> str:
    """A window whose credential names are replaced by one that the patterns don't know; its width stays."""
    name = OTHER_NAMES[zlib.crc32(near.encode("utf-8", "replace")) % len(OTHER_NAMES)]
    return _NAME.sub(name, near[:BEFORE])[-BEFORE:].rjust(BEFORE, "\0") + near[BEFORE:]


def _known(found: list[tuple[int, int]], spans: list[Span]) -> list[bool]:
    """Whether each candidate touches a base span; both are in order."""
    out, ahead, reach = [], spans[::-1], 0
    for start, end in found:
        while ahead and ahead[-1][1] < end:
            reach = max(reach, ahead.pop()[2])
        out.append(reach > start)
    return out


@dataclass
class SecretModel:
    network: CharNetwork
    slope: float
    shift: float
    threshold: float  # above 1: nothing is added

    def score(self, windows: list[str], rows: int = 4096) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        parts = [self.network.score(encode(windows[i : i + rows], WIDTH)) for i in range(0, len(windows), rows)]
        return _sigmoid(self.slope * _logit(np.concatenate(parts)) + self.shift) if parts else np.zeros(0)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(scores: np.ndarray, y: np.ndarray, rows: np.ndarray | None = None, steps: int = 200) -> tuple[float, float]:
    """Slope and shift that turn log-odds of scores into probabilities of held-out labels (Platt scaling).

    `rows` is the number of rows with each score and label, by default one. Labels are
    smoothed by the number of each, so that separable ones give finite odds.
    """
    rows = np.ones(len(y)) if rows is None else rows
    x, n = _logit(scores), np.array([rows[y == 0].sum(), rows[y == 1].sum()])
    goal = np.where(y == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(design @ weights)
        curve = (design * (rows * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (rows * (goal - p)))
        weights += step / max(1.0, np.abs(step).max())
    return float(max(weights[0], 1e-3)), float(weights[1])


def labelled_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every different window of the texts' candidates: near, secret, unseen (a secret under UNSEEN_NAMES) and held (out of training)."""

    def start():
        def work(_, texts):
            seen = {}
            for t in texts:
                if found := candidates(t):
                    for (s, e), known in zip(found, _known(found, base_spans(t)), strict=True):
                        seen |= dict.fromkeys(((w, known) for near in _windows(t, s, e) for w in ([near, renamed(near)] if known else [near])))
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in seen], pa.string()), pa.array([k for _, k in seen], pa.bool_())], ["near", "secret"])

        return work

    rows = rows_from_text(docs, "near string, secret boolean", start, text=text).distinct()
    unseen = F.col("secret") & F.substring("near", 1, BEFORE).rlike("|".join(UNSEEN_NAMES))
    return rows.withColumn("unseen", unseen).withColumn("held", F.col("unseen") | (F.pmod(F.xxhash64("near"), F.lit(4)) == 0))


def _train(rows: DataFrame, cost: dict[bool, float], passes: int) -> CharNetwork:
    """Each task learns from all its rows; after every pass, all go on from the mean of what they learned."""
    training = Training()
    for _ in range(passes):
        state = training.state

        def learn(batches, state=state):
            own, n = Training(state), 0
            for batch in batches:
                y = np.array(batch.column("secret").to_pylist(), float)
                own.learn(encode(batch.column("near").to_pylist(), WIDTH), y, np.where(y == 1, cost[True], cost[False]))
                n += len(y)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(state))), pa.array(own.state * n), pa.array(np.full(len(state), n))], ["place", "value", "n"])

        learned = rows.select("near", "secret").mapInArrow(learn, "place bigint, value double, n bigint")
        # Added in order of size, so that the sum doesn't depend on which task ends first.
        total = F.aggregate(F.array_sort(F.collect_list("value")), F.lit(0.0), lambda a, b: a + b)
        means = learned.groupBy("place").agg((total / F.sum("n")).alias("mean")).collect()
        training = Training(np.array([r["mean"] for r in sorted(means, key=lambda r: r["place"])]))
    return training.network


def fit_network(docs: DataFrame, recall: float = 0.95, text: str = "text", passes: int = 12, steps: int = 96_000) -> SecretModel:
    """Train on all key-like strings of the texts.

    A quarter of them is held out to calibrate the scores, and with it all findings
    under UNSEEN_NAMES. The threshold is the highest score that still finds the share
    `recall` of the latter (of all held-out findings, if there are none). There are up
    to `passes` passes over the rows, and at least two; fewer once each task has learned from `steps` rows.
    """
    shared_dir(docs.sparkSession)
    rows = labelled_windows(docs, text).sortWithinPartitions(F.xxhash64("near"), "near", "secret").checkpoint()
    none = SecretModel(Training().network, 1.0, 0.0, 2.0)  # nothing to tell apart: base spans only
    counts = {(r["secret"], r["held"]): r["count"] for r in rows.groupBy("secret", "held").count().collect()}
    known = [counts.get((label, False), 0) for label in (False, True)]
    if not all(known):
        return none
    cost = {label: (sum(known) / 2 / known[label]) ** 0.5 for label in (False, True)}
    # A pass over fewer rows than this would teach a task too little before the means are taken.
    tasks = max(1, min(rows.rdd.getNumPartitions(), sum(known) * passes // steps))
    network = _train(rows.where("not held").coalesce(tasks), cost, min(passes, max(2, -(-steps * tasks // sum(known)))))

    def score(batches):
        for batch in batches:
            odds = _logit(network.score(encode(batch.column("near").to_pylist(), WIDTH)))
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(odds * 100) / 100), batch.column("secret"), batch.column("unseen")], ["odds", "secret", "unseen"])

    scored = rows.where("held").select("near", "secret", "unseen").mapInArrow(score, "odds double, secret boolean, unseen boolean")
    held = scored.groupBy("odds", "secret", "unseen").count().orderBy("odds", "secret", "unseen").toPandas()
    odds, secret, unseen, n = (held[c].to_numpy() for c in ("odds", "secret", "unseen", "count"))
    slope, shift = calibrate(_sigmoid(odds), secret.astype(float), n)
    true = (unseen if unseen.any() else secret).astype(bool)
    if not true.any():
        return SecretModel(network, slope, shift, 2.0)
    found = np.cumsum(n[true])
    lowest = odds[true][np.searchsorted(found, int((1 - recall) * found[-1]), side="right")]
    return SecretModel(network, slope, shift, float(_sigmoid(slope * lowest + shift)))


def all_spans(texts: list[str], model: SecretModel) -> tuple[list[list[Span]], list[list[Span]], list[float]]:
    """The base spans of each text, those with what the network adds (kind `network`), and its highest score."""
    base, top = [base_spans(t) for t in texts], [0.0] * len(texts)
    every, windows, places = [list(b) for b in base], [], []

    def judge() -> None:
        first = np.cumsum([0, *(n for *_, n in places[:-1])])
        for (i, s, e, known, _), score in zip(places, np.maximum.reduceat(model.score(windows), first), strict=True):
            top[i] = max(top[i], float(score))
            if not known and score >= model.threshold:
                every[i].append(("network", s, e))
        windows.clear()
        places.clear()

    for i, t in enumerate(texts):
        found = candidates(t)
        for (s, e), known in zip(found, _known(found, base[i]), strict=True):
            near = _windows(t, s, e)
            windows += near
            places.append((i, s, e, known, len(near)))
            if len(windows) >= 4096:
                judge()
    if places:
        judge()
    return base, [_in_order(s) for s in every], top


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add counts per kind, a digest of the base spans, and all spans.

    New columns: n_assign, n_access, n_hex (base spans), base_sha256 (of
    `kind:start:end`, by start and kind), spans (base and added) and score (the highest
    probability of a secret among the text's key-like strings, 0 without any).
    """

    def start():
        def work(texts):
            base, every, top = all_spans(texts, model)
            counts = [[sum(s[0] == kind for s in b) for b in base] for kind in KINDS]
            return [*counts, [hashlib.sha256(joined(b).encode()).hexdigest() for b in base], [joined(s) for s in every], top]

        return work

    fields = {f"n_{kind}": "bigint" for kind in KINDS} | {"base_sha256": "string", "spans": "string", "score": "double"}
    return add_from_text(docs, fields, start, keep=keep, text=text)


def mask(text: str, spans: list[Span], by: str = "[SECRET]") -> str:
    """The text with every span, or run of overlapping spans, replaced."""
    out, end = [], 0
    for _, s, e in spans:
        if s >= end:
            out += [text[end:s], by]
        end = max(end, e)
    return "".join([*out, text[end:]])


def mask_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """The same rows and columns with secrets masked in the text; null texts stay null."""

    def start():
        def work(texts):
            return [[mask(t, s) for t, s in zip(texts, all_spans(texts, model)[1], strict=True)]]

        return work

    masked = "masked_text"
    while masked in docs.columns:
        masked += "_"
    out = add_from_text(docs, {masked: "string"}, start, text=text)
    return out.withColumn(text, F.when(F.col(text).isNotNull(), F.col(masked))).select(*docs.columns)


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the folder's `documents`."""
    docs = read_table(spark, root, "documents")
    return find_secrets(docs, fit_network(docs), keep=["doc_id"])
