"""Exact Jaccard join of documents on word n-grams, and its connected groups.

Two sets with a Jaccard similarity of at least t differ in few shingles for their
size. The universe of shingles is cut into segments by hash, more of them for
larger sets, so two such sets agree on most segments. Each set indexes only a
subset: its cheapest segments, in an order that every set shares. One more
segment than the pair may differ in is enough for a common one to be among them.
Segments cost more the fewer rare shingles they hold, so passages that many
documents share stay out of the index wherever the rest suffices.

Equal sets are joined once; only the first document of each is indexed. A crowded segment links its sets to one of them;
only sets that this leaves in different groups are compared with each other, first
by 512 parity bits, which can only rule out pairs that differ too much. Every
candidate pair is verified on the whole sets.

Words are runs without blanks, in lower case as far as A to Z. A text with fewer
than n words is one shingle; null, empty and blank texts have none and link with
nothing. Repeated rows belong to one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from carbonstar.llm.texts import Memo, bit_table, is_marked, read_table, rows_from_text, slices, texts_of
from carbonstar.operators.components import components
from carbonstar.operators.skew import join_counted, join_split
from carbonstar.sources.workspace import run_dir, shuffles_freed

#: Hash slots in which shingles are counted.
SLOTS = 1 << 20
#: A shingle is common if this share of all documents has it.
COMMON = 0.002
#: Earlier segments that a set carries into each of its segments.
EARLIER = 8


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes() -> Memo:
    return Memo(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest()))


def shingle_sets(texts: list[str], n: int, words: Memo) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles."""
    split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    out = []
    for ws in split:
        hashes = np.fromiter(map(words.__getitem__, ws), np.uint64, len(ws))
        size = min(n, len(ws))
        count = len(ws) - size + 1 if size else 0
        total = np.full(count, size, np.uint64)
        for i in range(size):
            total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
        out.append(np.unique(total))
    return out


def class_of(found: np.ndarray) -> int:
    """A name for a set that depends on nothing but its members."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), signed=True)


def parities(found: np.ndarray) -> np.ndarray:
    """512 bits: whether each slot has an odd number of members. Sets differ in no fewer members than bits."""
    odd = np.bincount((found >> np.uint64(8) & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class Segments:
    """Size bands and the indexed segments of sets, for a similarity of `percent` hundredths."""

    def __init__(self, percent: int, common: np.ndarray):
        self.percent, self.common = percent, common
        self.lows = [1]  # the smallest size of each band; linked sets are in one band or in neighbours
        while self.lows[-1] < 1 << 40:
            self.lows.append(self.lows[-1] * 100 // percent + 1)

    def differing(self, one: int, other: int) -> int:
        """The most members in which linked sets of these sizes can differ."""
        return (100 - self.percent) * (one + other) // (100 + self.percent)

    def keys(self, found: np.ndarray) -> np.ndarray:
        """What a set is indexed under: as the smaller or equal, and as the larger partner."""
        size = len(found)
        band = int(np.searchsorted(self.lows, size, side="right")) - 1
        upper = min(size * 100 // self.percent, self.lows[band + 2] - 1)
        parts = [self._cheapest(found, band, self.differing(size, upper) + 1)]
        if band:
            parts.append(self._cheapest(found, band - 1, self.differing(size, self.lows[band] - 1) + 1))
        return np.concatenate(parts)

    def _cheapest(self, found: np.ndarray, band: int, wanted: int) -> np.ndarray:
        largest = self.lows[band + 2] - 1
        n = self.differing(largest, largest) * 4 // 3 + 2
        segment = (found >> np.uint64(24)) % np.uint64(n)
        order = np.argsort(segment, kind="stable")
        held, first = np.unique(segment[order], return_index=True)
        members = np.add.reduceat(_mixed(found[order]), first)
        rare = np.add.reduceat((~self.common[found[order] & np.uint64(SLOTS - 1)]).astype(np.int64), first)
        cost = 3 - np.minimum(rare, 3)
        if len(held) < wanted:  # only then can two sets agree on nothing but empty segments
            empty = np.setdiff1d(np.arange(n, dtype=np.uint64), held)
            held, members, cost = np.append(held, empty), np.append(members, empty * 0), np.append(cost, np.full(len(empty), 9))
        keys = _mixed(members + _mixed(held * np.uint64(1 << 16) + np.uint64(band + 1)))
        return keys[np.lexsort((keys, cost))[:wanted]].view(np.int64)


def sized_and_counted(docs: DataFrame, n: int, key: str, text: str) -> DataFrame:
    """(key, n_shingles, class, slot) for every document, and (n_shingles, slot) for hash slots of frequent shingles."""
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_shingles bigint, class bigint, slot bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, rows, kind = word_hashes(), np.zeros(SLOTS, np.int64), 0, None
        for batch in batches:
            kind = batch.column(key).type
            for part in slices(batch, text):
                rows += part.num_rows
                sets = shingle_sets(texts_of(part, text), n, words)
                counts += np.bincount((np.concatenate(sets) & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                columns = [part.column(key), pa.array(map(len, sets), pa.int64()), pa.array([class_of(s) if len(s) else None for s in sets], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sets), pa.int64())], ["key", "n_shingles", "class", "slot"])
        # What a task leaves out is too little to make up half of the wanted share.
        often = np.flatnonzero(counts > max(1, COMMON / 2 * rows))
        if len(often):
            none = [pa.nulls(len(often), t) for t in (kind, pa.int64())]
            yield pa.RecordBatch.from_arrays([none[0], pa.array(counts[often]), none[1], pa.array(often)], ["key", "n_shingles", "class", "slot"])

    return docs.select(key, text).mapInArrow(run, schema)


def common_shingles(counted: DataFrame, documents: int) -> np.ndarray:
    """Which hash slots hold shingles that many documents have."""
    often = counted.groupBy("slot").agg(F.sum("n_shingles").alias("n")).where(F.col("n") >= max(3, COMMON * documents))
    common = np.zeros(SLOTS, bool)
    common[[r["slot"] for r in often.select("slot").collect()]] = True
    return common


def by_segment(sets: DataFrame) -> DataFrame:
    """A row for each of a set's sorted `segments`, with the EARLIER ones right before it.

    Sets that have one of those in common met there already. Rows don't grow with
    the number of segments; a pair may meet again after a long gap, but never misses its first segment.
    """
    rows = sets.select("*", F.posexplode("segments").alias("at", "segment"))
    before = F.slice("segments", F.greatest(F.col("at") - EARLIER, F.lit(0)) + 1, F.least("at", F.lit(EARLIER)))
    return rows.withColumn("before", before).drop("segments", "at")


def near_groups(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row; linked sets have a similarity of `percent` hundredths or more.

    component_id is the smallest key in reach of links, the own one for rows without shingles.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngram_join")

    def written(df: DataFrame, name: str) -> DataFrame:
        with shuffles_freed(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sets_of(schema: str, rows, keys: DataFrame):
        """Rows made by `rows` of the sets of documents whose keys are in `keys`; others may be among them."""
        wanted = spark.sparkContext.broadcast(bit_table(keys.select(F.xxhash64(keys[0]))))

        def start():
            words = word_hashes()

            def work(batch, texts):
                chosen = np.flatnonzero(is_marked(wanted.value, batch.column("_hash").to_numpy()))
                return rows([s for s in shingle_sets([texts[i] for i in chosen], n, words) if len(s)])

            return work

        return rows_from_text(docs.withColumn("_hash", F.xxhash64(key)), schema, start, columns=["_hash"], text=text)

    found = written(sized_and_counted(docs, n, key, text), "sized")
    sized = found.where("slot is null").drop("slot")
    firsts = written(sized.where("class is not null").groupBy("class").agg(F.min("key").alias("first"), F.count("*").alias("n")), "firsts")
    index = spark.sparkContext.broadcast(Segments(percent, common_shingles(found.where("slot is not null"), sized.count())))

    def indexed(sets):
        keys = [index.value.keys(s) for s in sets]
        counts = [len(k) for k in keys]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.zeros(0, np.int64), *keys])), pa.array(np.repeat(np.array([class_of(s) for s in sets], np.int64), counts)),
            pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), counts)),
        ], ["segment", "class", "size"])

    by_class = Window.partitionBy("segment").orderBy("class")
    entries = sets_of("segment bigint, class bigint, size int", indexed, firsts.select("first")).withColumn("first", F.first(F.struct("class", "size")).over(by_class))
    shared = written(entries.where("class != first.class").distinct(), "shared")
    a, b = F.struct("class", "size"), F.col("first")
    alike = 100 * F.least("size", "first.size") >= percent * F.greatest("size", "first.size")
    stars = written(shared.where(alike).select(F.col("class").alias("a"), F.col("first.class").alias("b")).distinct(), "stars")

    def members(sets):
        columns = [[s.view(np.int64) for s in sets], [parities(s) for s in sets]]
        return pa.RecordBatch.from_arrays([pa.array(map(class_of, sets), pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["class", "members", "odd"])

    candidates = shared.select("class").unionByName(shared.select("first.class")).distinct()
    sets = sets_of("class bigint, members array<bigint>, odd array<bigint>", members, firsts.join(candidates, "class").select("first"))
    sets = written(sets.groupBy("class").agg(F.first("members").alias("members"), F.first("odd").alias("odd")), "sets")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose whole sets are similar enough."""
        both = pairs.join(sets.select(F.col("class").alias("a"), F.col("members").alias("of_a")), "a")
        both = join_split(both, sets.select(F.col("class").alias("b"), F.col("members").alias("of_b")), "b", "a", pairs.count())
        same = F.size(F.array_intersect("of_a", "of_b"))
        return written(both.where(100 * same >= percent * (F.size("of_a") + F.size("of_b") - same)).select("a", "b"), name)

    links = linked(stars, "links")
    groups = components(links, "a", "b")
    # Sets that share a segment but not a group are compared with each other.
    entries = shared.select("segment", a.alias("set")).unionByName(shared.select("segment", b.alias("set")).distinct())
    entries = entries.join(groups.select(F.col("node").alias("class"), "root"), F.col("set.class") == F.col("class"), "left")
    entries = entries.select("segment", "set", F.coalesce("root", "set.class").alias("root"))
    split = entries.groupBy("segment").agg(F.min("root").alias("one"), F.max("root").alias("other")).where("one != other").select("segment")
    apart = entries.join(split, "segment", "left_semi").groupBy("set", "root").agg(F.sort_array(F.collect_set("segment")).alias("segments"))
    apart = written(apart.join(sets.select(F.col("class").alias("of"), "odd"), F.col("set.class") == F.col("of")).drop("of"), "apart")
    open_ = by_segment(apart)
    x, y = open_.alias("x"), open_.alias("y")
    other = F.expr("x.segment = y.segment and x.set.class > y.set.class and x.root != y.root")
    sizes = F.expr(f"100 * least(x.set.size, y.set.size) >= {percent} * greatest(x.set.size, y.set.size)")
    differing = " + ".join(f"bit_count(x.odd[{i}] ^ y.odd[{i}])" for i in range(8))
    near = F.expr(f"({differing}) * {100 + percent} <= {100 - percent} * (x.set.size + y.set.size)")
    once = F.expr("not arrays_overlap(x.before, y.before)")  # not at every segment that a pair shares
    pairs = x.join(y, other & sizes & near & once).select(F.col("x.set.class").alias("a"), F.col("y.set.class").alias("b")).distinct()
    rest = linked(written(pairs.join(stars, ["a", "b"], "left_anti"), "rest"), "more_links")
    if not rest.isEmpty():
        groups = components(links.unionByName(rest), "a", "b")

    grouped = written(firsts.join(groups.withColumnRenamed("node", "class"), "class"), "grouped")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"), F.count("*").alias("classes"))
    named = join_counted(grouped, smallest, "root", "classes", grouped.count()).select("class", "smallest")
    classes = firsts.join(named, "class", "left").select("class", F.coalesce("smallest", "first").alias("component_id"), "n")
    found = join_counted(sized, classes, "class", "n", sized.count()).select("key", "n_shingles", "component_id")
    found = found.unionByName(sized.where("class is null").select("key", "n_shingles", F.col("key").alias("component_id")))
    return found.withColumnRenamed("key", key)


def near_groups_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_groups(read_table(spark, root, "documents"), n=4, percent=85)


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest key, and all documents without shingles.

    Of rows with equal keys and texts one stays. Rows without a key stay unless
    all of them are copies of others.
    """
    found = near_groups(docs, n, percent, key, text)
    if not found.where("n_shingles > 0").groupBy(key).count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates([key, text])
    own = F.col(key).eqNullSafe(F.col("component_id"))
    copies, folder = found.groupBy(key).agg(F.bool_or(own).alias("stays")).where("not stays").select(F.col(key).alias("_copy")), run_dir(docs.sparkSession, "near_copies")
    # Written first, so that Spark knows their size and need not shuffle the documents if there are few.
    with shuffles_freed(docs.sparkSession):
        copies.write.parquet(folder)
    copies = docs.sparkSession.read.parquet(folder)
    return docs.join(copies, F.col(key).eqNullSafe(F.col("_copy")), "left_anti")
