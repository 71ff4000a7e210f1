"""Collocations: phrases whose words occur together more often than apart.

Every prefix keeps a stripe, the counts of what follows it. Tasks build stripes
from whole texts, adding up the counts of all their texts before they send them, and
equal prefixes merge theirs element by element. A merged
stripe gives the counts of all extensions of its prefix and their total; the
largest ones tell which phrases only ever occur inside a longer one. A phrase can
only be frequent if all shorter phrases in it are, and if its hash is. So phrases of
two and three words are first counted by their hashes, which take little space, and
stripes leave out what holds one that can't be frequent.

Which can is looked up in a table of bits of fixed size. Equal hashes and false
positives there cost time and nothing else, as the counts in stripes are exact.

Everything is counted per language. Null and empty texts hold no phrase, rows
without a language belong to `und`, repeated rows count each time, and an empty
table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.llm.texts import bit_table, is_marked, read_table, rows_from_text
from carbonstar.operators.skew import join_split
from carbonstar.sources.workspace import run_dir, shuffles_freed

#: Stripes with a very common prefix are kept in this many parts.
PARTS = 64
#: Text bytes that a task counts at once.
STRIPE_BYTES = 12_000_000
#: Number of different hashes, and of the ranges of them that are counted together.
HASHES, RANGES = 1 << 32, 1024
#: Factors by which the checksums of a phrase's words count for its hash.
_WEIGHTS = (31, 1009, 52_361)

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_BREAKS))


class Corpus:
    """The words of some texts as numbers, with -1 between pieces and texts."""

    def __init__(self, texts: list[str], langs: pa.Array):
        spaced = [t.encode("utf-8", "surrogatepass").translate(_SIGNS).replace(b".", b" . ") + b" . " for t in texts]
        split = pc.ascii_split_whitespace(pa.array(spaced, pa.binary()).cast(pa.string()))
        words, langs = split.flatten().dictionary_encode(), langs.dictionary_encode()
        self.words, self.lang_names = words.dictionary, langs.dictionary
        names = self.words.to_pylist()
        self.tokens = words.indices.to_numpy().astype(np.int64)
        for blank in ("", "."):
            if blank in names:
                self.tokens[self.tokens == names.index(blank)] = -1
        self.langs = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(split.offsets.to_numpy()))
        self.sums, self.lang_sums = (np.array([zlib.crc32(x.encode()) for x in of], np.int64) for of in (names, self.lang_names.to_pylist()))

    def hashes(self, words: int, at: np.ndarray) -> np.ndarray:
        """A hash of the phrase of so many words that starts at each place."""
        sums = sum(w * self.sums[self.tokens[at + i]] for i, w in zip(range(words), _WEIGHTS, strict=False))
        return (self.lang_sums[self.langs[at]] + sums) % HASHES

    def starts(self, words: int, known: np.ndarray | None, known_words: int) -> np.ndarray:
        """Where a phrase of so many words starts of which all parts of `known_words` words are marked in `known`."""
        n = max(0, len(self.tokens) - words + 1)
        good = np.ones(n, bool)
        for i in range(words):
            good &= self.tokens[i : n + i] >= 0
        if known is not None:
            marked = is_marked(known, self.hashes(known_words, np.arange(len(self.tokens) - known_words + 1)))
            for i in range(words - known_words + 1):
                good &= marked[i : n + i]
        return np.flatnonzero(good)

    def phrases(self, words: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One place of each different phrase that starts at `at`, and how often it does."""
        size, group = len(self.words), self.langs[at]
        for i in range(words):
            group = group * size + self.tokens[at + i]
            if i % 2 or i == words - 1:  # before the numbers outgrow 64 bits
                group, found = pd.factorize(group)
        first = np.empty(len(found), np.int64)
        first[group[::-1]] = at[::-1]
        return first, np.bincount(group, minlength=len(found))

    def hash_counts(self, words: int, known: np.ndarray) -> pa.RecordBatch:
        """How often each hash of a phrase of so many words occurs, by ranges of hashes.

        Left out are phrases with a part, shorter by one word, that isn't marked in `known`.
        """
        hashes, counts = np.unique(self.hashes(words, self.starts(words, known, words - 1)), return_counts=True)
        ranges, cuts = np.unique(hashes // (HASHES // RANGES), return_index=True)
        offsets = pa.array(np.append(cuts, len(hashes)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (hashes % (HASHES // RANGES), counts)]
        return pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *lists], ["range", "hashes", "counts"])

    def counts(self, sizes: Sequence[int], known: np.ndarray | None, common: np.ndarray) -> pa.Table:
        """Rows of (stripe, next, count) for all phrases of the given sizes.

        The prefix in a stripe's name has up to two words, and fewer than the shortest phrase.
        `known` marks the phrases of up to three words that count, `common` holds the hashes of very common prefixes.
        """
        prefix = min(sizes[0] - 1, 2)
        found = [self.phrases(size, self.starts(size, known, min(size, 3))) for size in sizes]
        at, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        nexts = pa.concat_arrays([self._joined(first + prefix, size - prefix) for size, (first, _) in zip(sizes, found, strict=True)])
        spread = np.isin(self.hashes(prefix, at), common) if prefix else np.ones(len(at), bool)
        part = np.where(spread, self.sums[self.tokens[at + prefix]] % PARTS, 0)
        name = [pa.array(part).cast(pa.string()), self._joined(at, prefix), self.lang_names.take(pa.array(self.langs[at]))]
        return pa.table({"stripe": pc.binary_join_element_wise(*name, "\n"), "next": nexts, "count": counts.astype(np.int64)})

    def _joined(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases of so many words that start at `at`, as text."""
        parts = [self.words.take(pa.array(self.tokens[at + i])) for i in range(words)]
        return pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(at), pa.string())


def added(tables: list[pa.Table]) -> pa.Table:
    """Rows of (stripe, next, count), with the counts of equal ones added up."""
    return pa.concat_tables(tables).group_by(["stripe", "next"], use_threads=False).aggregate([("count", "sum")]).rename_columns(["stripe", "next", "count"])


def by_stripe(table: pa.Table, least: int = 0) -> pa.RecordBatch:
    """One row per stripe, with the total of its counts; words below `least` go after that."""
    stripes = table["stripe"].combine_chunks().dictionary_encode()
    code, counts = stripes.indices.to_numpy(), table["count"].to_numpy()
    totals = np.bincount(code, counts, len(stripes.dictionary)).astype(np.int64)
    kept = np.flatnonzero(counts >= least)
    kept = kept[np.argsort(code[kept], kind="stable")]
    offsets = pa.array(np.searchsorted(code[kept], np.arange(len(totals) + 1)), pa.int32())
    of = table.select(["next", "count"]).take(pa.array(kept)).combine_chunks()
    lists = [pa.ListArray.from_arrays(offsets, of[c].combine_chunks()) for c in ("next", "count")]
    return pa.RecordBatch.from_arrays([stripes.dictionary, pa.array(totals), *lists], ["stripe", "total", "nexts", "counts"])


def task_stripes(counted: Iterator[pa.Table], together: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The stripes of a task, which adds up what it counted in its texts as long as that gives few rows."""

    def sent(table: pa.Table) -> pa.RecordBatch:
        rows = by_stripe(table)
        return pa.RecordBatch.from_arrays([rows["stripe"], pc.binary_join(rows["nexts"], "\n"), rows["counts"]], ["stripe", "nexts", "counts"])

    waiting, size = [], 0
    for table in counted:
        waiting.append(table)
        size += table.num_rows
        if size > together:
            waiting = [added(waiting)]
            size = waiting[0].num_rows
            if size > together // 2:
                yield sent(waiting[0])
                waiting, size = [], 0
    if waiting:
        yield sent(added(waiting))


def merge_stripes(batches: Iterator[pa.RecordBatch], least: int, together: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Add up equal stripes, which arrive one after another; words below `least` go after that."""
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            parents = pc.list_parent_indices(batch.column("counts"))
            nexts = pc.split_pattern(batch.column("nexts"), "\n").flatten()
            waiting.append(pa.table([batch.column("stripe").take(parents), nexts, batch.column("counts").flatten()], ["stripe", "next", "count"]))
            size += len(parents)
        if size > together:
            table = added(waiting)
            last = pc.equal(table["stripe"], batch.column("stripe")[-1])
            yield by_stripe(table.filter(pc.invert(last)), least)
            waiting, size = [table.filter(last)], 0
    if waiting:
        yield by_stripe(added(waiting), least)


def frequent_hashes(texts: DataFrame, words: int, known: np.ndarray, least: int) -> DataFrame:
    """(hash, count) of the hashes that phrases of so many words have `least` times or more in `texts` (text, lang)."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def start():
        return lambda batch, texts: Corpus(texts, batch.column("lang")).hash_counts(words, shared.value)

    def frequent(table: pa.Table) -> pa.Table:
        hashes, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("hashes", "counts"))
        group, found = pd.factorize(hashes)
        totals = np.bincount(group, counts, len(found)).astype(np.int64)
        kept = totals >= least
        return pa.table({"hash": found[kept].astype(np.int64) + table["range"][0].as_py() * (HASHES // RANGES), "count": totals[kept]})

    counted = rows_from_text(texts, "range int, hashes array<int>, counts array<int>", start, columns=["lang"], slice_bytes=STRIPE_BYTES)
    return counted.groupBy("range").applyInArrow(frequent, "hash bigint, count bigint")


def merged_stripes(docs: DataFrame, least: int, longest: int, text: str, lang: str) -> DataFrame:
    """Rows of (lang, prefix, total, nexts, counts): merged stripes with what follows their prefix `least` times or more.

    For the empty prefix, `total` counts all words of the texts.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with shuffles_freed(spark):
            rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def merged(groups: list[Sequence[int]], known: np.ndarray | None, common: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast((known, common))

        def start():
            def work(batch: pa.RecordBatch, texts: list[str]) -> pa.Table:
                corpus = Corpus(texts, batch.column("lang"))
                return pa.concat_tables([corpus.counts(sizes, *shared.value) for sizes in groups])

            return work

        schema, parts = "stripe string, nexts string, counts array<bigint>", F.split("stripe", "\n", 3)
        stripes = rows_from_text(texts, schema, start, columns=["lang"], slice_bytes=STRIPE_BYTES, combine=task_stripes)
        stripes = stripes.repartition("stripe").sortWithinPartitions("stripe")
        rows = stripes.mapInArrow(lambda batches: merge_stripes(batches, least), "stripe string, total bigint, nexts array<string>, counts array<bigint>")
        return rows.select(parts[2].alias("lang"), parts[1].alias("prefix"), "total", "nexts", "counts").where("size(nexts) > 0 or prefix = ''")

    words = stored(merged([[1]], None, np.zeros(0, np.int64)), "words")
    all_words = words.agg(F.sum("total")).first()[0] or 0
    word_hash = F.pmod(F.crc32("lang") + _WEIGHTS[0] * F.crc32("phrase"), F.lit(HASHES))
    frequent = [phrases_of(words).select(word_hash.alias("hash"), F.col("a").alias("count"))]
    for size in range(2, min(longest, 3) + 1):
        frequent.append(stored(frequent_hashes(texts, size, bit_table(frequent[-1].select("hash")), least), f"hashes{size}"))
    often = frequent[0].union(frequent[1]).where(F.col("count") * 1000 >= all_words)
    common = np.array([r[0] for r in often.select("hash").distinct().collect()], np.int64)  # two thousand at most
    known = bit_table(reduce(DataFrame.union, frequent[1:]).select("hash"))
    groups = [sizes for sizes in ([2], range(3, longest + 1)) if sizes]
    return words.union(stored(merged(groups, known, common), "phrases"))


def phrases_of(stripes: DataFrame) -> DataFrame:
    """(lang, phrase, words, a) for all that follows any prefix."""
    each = stripes.select("lang", "prefix", F.inline(F.arrays_zip("nexts", "counts")))
    phrase = F.when(F.col("prefix") == "", F.col("nexts")).otherwise(F.concat_ws(" ", "prefix", "nexts"))
    return each.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), F.col("counts").alias("a"))


def _id(phrase: Column | str) -> Column:
    return F.concat_ws("\n", phrase, "lang")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for phrases of two words or more that occur `least` times.

    a, l and r count the phrase and its two sides at the cut with the lowest score,
    n all words of the language. Phrases that only occur inside a longer one are left out.
    """
    stripes = merged_stripes(docs, least, longest, text, lang)
    totals = stripes.where("prefix = ''").groupBy("lang").agg(F.sum("total").alias("n"))
    counts = phrases_of(stripes).withColumn("id", _id("phrase"))
    found = counts.where("words > 1")

    # What always continues in the same way has a longer phrase as frequent as itself, by one word on either side.
    shorter = F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))
    longer = found.where("words > 2").select("lang", "a", F.explode(shorter).alias("phrase"))
    longer = longer.groupBy(_id("phrase").alias("id")).agg(F.max("a").alias("most"))
    found = found.join(longer, "id", "left").where("most is null or most < a").drop("most")

    words = F.split("phrase", " ")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("*", _id(F.array_join(F.slice(words, 1, F.col("k")), " ")).alias("left"), _id(F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ")).alias("right"))
    total = cuts.count()
    cuts = join_split(cuts, counts.select(F.col("id").alias("left"), F.col("a").alias("l")), "left", "phrase", total)
    cuts = join_split(cuts, counts.select(F.col("id").alias("right"), F.col("a").alias("r")), "right", "phrase", total)
    whole = {c: F.col(c).cast("decimal(16,0)") for c in "alrn"}
    cuts = cuts.join(F.broadcast(totals), "lang").withColumns(whole).withColumn("score", F.expr("(a * n * 1000) div (l * r)"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest)
    return scored.select("lang", "phrase", *(F.col(c).cast("bigint").alias(c.split(".")[-1]) for c in ("a", "cut.l", "cut.r", "n", "cut.score")))


def top_collocations(found: DataFrame, top: int = 2000) -> DataFrame:
    """The first `top` phrases of each language by score, then count, then bytes, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the folder's `documents`."""
    return top_collocations(collocations(read_table(spark, root, "documents")))
