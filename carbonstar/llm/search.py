"""Ranked search: the best documents for each question, exactly, by trees of balls.

A document is a vector of term values, a question one of term weights, and the
score their inner product. Tasks build a tree over each block of documents: every
ball holds documents near its centre. No document in a ball can score more than
its centre does, plus its radius times the length of the question's vector. Balls
are searched best-first until no bound reaches the scores already found. Bounds
are rounded up, and the scores themselves are whole numbers, so nothing is lost.

Terms are runs of letters and digits, in lower case as far as A to Z. Questions
and documents without terms match nothing. Repeated rows are ranked one by one,
rows without a key after those with equal scores. Without documents or questions
there are no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.llm.texts import read_table, rows_from_text
from carbonstar.sources.workspace import run_dir

#: Text bytes of the questions that are searched at once.
BLOCK_BYTES = 1_000_000
#: Documents in a tree, and in a leaf.
TREE, LEAF = 4096, 32
#: How often the halves of a ball are centred again.
ROUNDS = 4

_SIGNS = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_SIGNS).split()


def term_counts(docs: DataFrame, number: dict[bytes, int], key: str, text: str) -> DataFrame:
    """(key, n, terms, counts) for each document: all its terms, and those in `number` with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def start():
        get, size = shared.value.get, len(shared.value)

        def work(batch, texts):
            split = list(map(terms, texts))
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            found = np.fromiter(map(get, chain.from_iterable(split), repeat(-1)), np.int64, lengths.sum())
            row = np.repeat(np.arange(len(split)), lengths)
            held, counts = np.unique((row * size + found)[found >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(held, np.arange(len(split) + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (held % size, counts)]
            return pa.RecordBatch.from_arrays([batch.column(key), pa.array(lengths), *lists], ["key", "n", "terms", "counts"])

        return work

    kind = docs.schema[key].dataType.simpleString()
    return rows_from_text(docs, f"key {kind}, n bigint, terms array<int>, counts array<int>", start, columns=[key], text=text)


@dataclass
class Ball:
    """Documents around a centre, by their places in the tree's `rows`; a leaf has no parts."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, ...] = ()


class BallTree:
    """Balls over sparse rows: row i has `values` of `terms` from offsets[i] to offsets[i + 1]."""

    def __init__(self, offsets: np.ndarray, term: np.ndarray, values: np.ndarray, weight: np.ndarray, leaf: int = LEAF):
        self.offsets, self.leaf = offsets, leaf
        self.used, self.term = np.unique(term, return_inverse=True)  # centres have room for these terms only
        self.values = values
        # Terms of which documents differ much, for the weight they carry, would widen every ball. Scaled down, they don't.
        n = max(1, len(offsets) - 1)
        mean, square = (np.bincount(self.term, values.astype(float) ** p, len(self.used)) / n for p in (1, 2))
        self.scale = np.sqrt(weight[self.used] / np.sqrt(np.maximum(square - mean**2, 1)) + 1e-12)
        self.scaled = values * self.scale[self.term]
        self.squares = self._row_sums(np.arange(len(offsets) - 1), lambda at: self.scaled[at] ** 2)
        self.rows = np.zeros(0, np.int64)
        self.root = self._ball(np.arange(len(offsets) - 1))
        # Documents of a leaf lie next to each other from here on.
        at, begins = self._entries(self.rows)
        self.offsets, self.term, self.values = np.append(begins, len(at)), self.term[at], values[at]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of `rows` are, and where each row's begin among them."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        ends = np.cumsum(sizes)
        return np.repeat(self.offsets[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0), ends - sizes

    def _row_sums(self, rows: np.ndarray, of) -> np.ndarray:
        at, begins = self._entries(rows)
        sums = np.concatenate([[0], np.cumsum(of(at))])
        return sums[np.append(begins[1:], len(at))] - sums[begins]

    def _distances(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """At least the distance of each row from the centre: what rounding may take away is added."""
        products = self._row_sums(rows, lambda at: self.scaled[at] * centre[self.term[at]])
        own = centre @ centre
        total = self.squares[rows].sum() + len(rows) * own
        return np.sqrt(np.maximum(self.squares[rows] - 2 * products + own, 0) + 1e-11 * total)

    def _ball(self, rows: np.ndarray) -> Ball:
        centre = self._mean(rows)
        far = self._distances(rows, centre)
        ball = Ball(len(self.rows), len(self.rows) + len(rows), centre, float(far.max()))
        if len(rows) > self.leaf:
            # Two documents that are far apart start the halves, whose centres then divide them anew.
            one = self._mean(rows[[far.argmax()]])
            other = self._mean(rows[[self._distances(rows, one).argmax()]])
            half = len(rows) // 2
            for _ in range(ROUNDS):
                towards = one - other
                order = np.argsort(-self._row_sums(rows, lambda at: self.scaled[at] * towards[self.term[at]]), kind="stable")
                parts = rows[order[:half]], rows[order[half:]]
                one, other = map(self._mean, parts)
            ball.parts = tuple(map(self._ball, parts))
        else:
            self.rows = np.append(self.rows, rows)
        return ball

    def _mean(self, rows: np.ndarray) -> np.ndarray:
        at, _ = self._entries(rows)
        return np.bincount(self.term[at], self.scaled[at], len(self.used)) / len(rows)

    def search(self, weights: np.ndarray, least: int, found) -> int:
        """Call `found`(rows, scores) for leaves, best bound first, until no ball can reach `least`, which it returns anew.

        `weights` has the question's whole weight for every term. Returns the number of leaves that were read.
        """
        own = weights[self.used]
        asked = np.flatnonzero(own)
        near = own[asked] / self.scale[asked]

        def bound(ball: Ball) -> float:
            centre = ball.centre[asked]
            held = near * (centre > 0)  # terms that no document of the ball has don't count
            return (float(centre @ near) + math.sqrt(float(held @ held)) * ball.radius) * (1 + 1e-9) + 1

        waiting, leaves, n = [(-bound(self.root), 0, self.root)], 0, 1
        while waiting:
            best, _, ball = heapq.heappop(waiting)
            if -best < least:
                break
            for part in ball.parts:
                if (reach := min(-best, bound(part))) >= least:
                    heapq.heappush(waiting, (-reach, n, part))
                    n += 1
            if not ball.parts:
                leaves += 1
                ends = self.offsets[ball.start : ball.end + 1]
                sums = np.cumsum(np.append(0, own[self.term[ends[0] : ends[-1]]] * self.values[ends[0] : ends[-1]]))[ends - ends[0]]
                least = found(self.rows[ball.start : ball.end], np.diff(sums))
        return leaves


def _best(counted: DataFrame, questions: list[np.ndarray], weight: np.ndarray, documents: int, words: int, top: int) -> DataFrame:
    """(question, key, score) for the best documents of each task."""
    spark = counted.sparkSession
    shared = spark.sparkContext.broadcast((questions, weight))
    kind = counted.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, weight = shared.value
        best: list[list[tuple]] = [[] for _ in questions]  # (-score, no key, key), best first
        for batch in batches:
            for start in range(0, batch.num_rows, TREE):
                block = batch.slice(start, TREE)
                term, counts = (block.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                sizes = np.diff(block.column("terms").offsets.to_numpy())
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                length = np.repeat(10 + 90 * block.column("n").to_numpy() * documents // words, sizes)
                tree = BallTree(offsets, term, 1_000_000_000 * counts // (1000 * counts + 8 * length), weight)
                keys = block.column("key").to_pylist()
                for q, asked in enumerate(questions):
                    weights = np.zeros(len(weight), np.int64)
                    weights[asked] = weight[asked]

                    def found(rows, scores, q=q, keys=keys):
                        least = -best[q][-1][0] if len(best[q]) == top else 1
                        high = scores >= least
                        new = [(-s, keys[r] is None, keys[r] or 0) for r, s in zip(rows[high].tolist(), scores[high].tolist(), strict=True)]
                        if new:
                            best[q] = sorted([*best[q], *new])[:top]
                        return -best[q][-1][0] if len(best[q]) == top else 1

                    tree.search(weights, found(np.zeros(0, int), np.zeros(0, int)), found)
        rows = [(q, None if unnamed else key, -s) for q, of in enumerate(best) for s, unnamed, key in of]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), batch_type, pa.int64()), strict=True)], ["question", "key", "score"])

    batch_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return counted.mapInArrow(run, f"question int, key {kind}, score bigint")


def _ranked(found: DataFrame, top: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """(item, rank, key, score) of the `top` documents with a positive score for each item.

    A term's weight falls with the share of documents that hold it; its value in a
    document rises with its occurrences and falls with the document's length.
    Keys are whole numbers or strings. Items are searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    folder, results = run_dir(spark, "search"), []
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = items.select(F.col(item).alias("item"), F.col(text).alias("text")).withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    for block in range(blocks):
        asked = dealt.where(F.col("block") == block).drop("block").collect()
        number: dict[bytes, int] = {}
        questions = [np.unique([number.setdefault(t, len(number)) for t in terms(r["text"])]).astype(np.int64) for r in asked]
        if not number:
            continue
        path = f"{folder}/{block}"
        term_counts(docs, number, key, text).where("n > 0").write.parquet(path)
        counted = spark.read.parquet(path)
        documents, words = counted.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            continue
        holding = np.zeros(len(number), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one for each term of the block
            holding[row["term"]] = row["count"]
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        found = _best(counted.where(F.size("terms") > 0), questions, weight, documents, words, top)
        # The lists of all tasks are cut down in groups before those of a question come together.
        found = _ranked(found.withColumn("part", F.spark_partition_id() % 256), top, "question", "part")
        found = _ranked(found.drop("part", "rank"), top, "question")
        names = spark.createDataFrame([(q, r["item"]) for q, r in enumerate(asked)], f"question int, item {items.schema[item].dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "question").select("item", "rank", "key", "score"))
    if not results:
        return items.crossJoin(docs.limit(0)).select(items[item], F.lit(0).alias("rank"), docs[key], F.lit(0).cast("bigint").alias("score"))
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of the folder's `documents` for each `benchmark` item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
