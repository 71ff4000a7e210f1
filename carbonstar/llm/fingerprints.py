"""Order-aware fingerprints that follow edit distance, in DataFrame functions alone.

Order MinHash: every run of three words gets a hash together with the number of
its occurrence, and is dealt into a bin by it. Each bin keeps its two smallest
runs in their text order, and the hash of that pair is the bin's sign. Texts
with the same words in another order therefore differ.

A null text counts as empty and has an empty fingerprint. Equal texts have equal
fingerprints. Parts without spaces that are too long for a word are cut into characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.llm.texts import read_table

BINS, RUN = 64, 3
#: The most characters of a word.
LONGEST = 64
_LOWEST = -(2**63)


def add_signs(df: DataFrame, text: str, signs: str) -> DataFrame:
    """Add a text's signs, one for each bin with a run: a hash, and the bin in its lowest bits.

    Each step is a column of its own, because a function that looks into an
    array would otherwise build that array again for each element.
    """
    words, runs, marks = (f"{signs}_{step}" for step in ("words", "runs", "marks"))
    df = df.withColumn(words, F.split(text, " "))
    cut = F.flatten(F.transform(words, lambda w: F.when(F.length(w) > LONGEST, F.split(w, "")).otherwise(F.array(w))))
    cut = F.when(F.exists(words, lambda w: F.length(w) > LONGEST), cut).otherwise(F.col(words))
    df = df.withColumn(words, F.when(F.length(text) > 0, F.transform(cut, lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))

    def run(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, i + j) for j in range(RUN)]).alias("run"), i.alias("at"))

    places = F.sequence(F.lit(0), F.greatest(F.size(words) - RUN, F.lit(0)))
    df = df.withColumn(runs, F.when(F.size(words) > 0, F.sort_array(F.transform(places, run))))

    def earlier(x: Column, i: Column) -> Column:
        """Equal runs are neighbours, so doubling steps find how many stand before this one."""

        def same(back: Column) -> Column:
            return F.get(runs, i - back)["run"] == x["run"]

        steps = F.array(*[F.lit(1 << n) for n in range(23, -1, -1)])
        count = F.aggregate(steps, F.lit(0), lambda n, step: F.when((n + step <= i) & same(n + step), n + step).otherwise(n))
        return F.when((i > 0) & same(F.lit(1)), count).otherwise(0)

    def mark(x: Column, i: Column) -> Column:
        value = F.xxhash64(x["run"], earlier(x, i))
        return F.struct(value.bitwiseAND(BINS - 1).alias("bin"), value.alias("value"), x["at"].alias("at"))

    df = df.withColumn(marks, F.sort_array(F.transform(runs, mark)))

    def sign(x: Column, i: Column) -> Column:
        """The sign of the bin that starts here; null elsewhere."""
        after = F.get(marks, i + 1)
        pair = (
            F.when(F.coalesce(after["bin"] != x["bin"], F.lit(True)), F.xxhash64(x["value"]))
            .when(x["at"] < after["at"], F.xxhash64(x["value"], after["value"]))
            .otherwise(F.xxhash64(after["value"], x["value"]))
        )
        starts = (i == 0) | (F.get(marks, i - 1)["bin"] != x["bin"])
        return F.when(starts, F.shiftleft(pair, 6).bitwiseOR(x["bin"]))

    found = F.coalesce(F.array_compact(F.transform(marks, sign)), F.array().cast("array<bigint>"))
    return df.withColumn(signs, found).drop(words, runs, marks)


def likeness(one: str, other: str) -> Column:
    """The share of equal signs among the bins that either text has; 1 for two empty texts."""
    bins = [F.transform(c, lambda s: s.bitwiseAND(BINS - 1)) for c in (one, other)]
    return F.coalesce(F.try_divide(F.size(F.array_intersect(one, other)), F.size(F.array_union(*bins))), F.lit(1.0))


def written(signs: str) -> Column:
    return F.array_join(F.transform(signs, lambda s: F.lower(F.hex(s))), ".")


def with_next_text(docs: DataFrame, key: str = "doc_id", bucket_rows: int = 2000) -> DataFrame:
    """Add the signs of `text` and, by falling key, the next row's text and signs; the last row's next is the first.

    Rows are dealt into ranges of keys. The largest row of each range also
    visits the range above, where it follows the smallest row. Null keys come
    last, and rows with equal keys follow each other by text.
    """
    order = F.coalesce(F.col(key), F.lit(_LOWEST))
    n = min(10_000, docs.count() // bucket_rows)
    cuts = docs.select(F.percentile_approx(order, [i / (n + 1) for i in range(1, n + 1)], 100_000)).first()[0] if n else None
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    docs = docs.withColumn("order", order)
    docs = docs.withColumn("range", F.size(F.filter(bounds, lambda b: b < F.col("order"))))
    largest = docs.groupBy("range").agg(F.max("order").alias("order")).orderBy("range").collect()
    visits = [(r["order"], to["range"]) for r, to in zip(largest, [*largest[1:], *largest[:1]], strict=True)]
    visitors = docs.sparkSession.createDataFrame(visits, "order bigint, visit int")
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("visitor")), F.struct(F.col("visit").alias("range"), F.lit(True).alias("visitor")))
    placed = docs.join(F.broadcast(visitors), "order", "left").withColumn("place", F.explode(F.filter(places, lambda p: p["range"].isNotNull())))
    placed = placed.select(key, "text", "order", "place.*").repartition("range")
    following = Window.partitionBy("range").orderBy("visitor", F.desc("order"), "text")
    both = add_signs(placed, "text", "signs").withColumn("next", F.lead(F.struct("text", "signs")).over(following))
    return both.where(~F.col("visitor")).select(key, "text", "signs", F.col("next.text").alias("next_text"), F.col("next.signs").alias("next_signs"))


def fingerprints_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy of it.

    The edited text keeps the first half of the document and goes on with the
    start of the next one, by falling doc_id.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    both = with_next_text(docs).select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "signs", "next_signs", edited.alias("edited"))
    both = add_signs(both, "edited", "edited_signs")
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), written("signs").alias("fingerprint"),
        written("edited_signs").alias("edited_fingerprint"), likeness("signs", "edited_signs").alias("near_edited"),
        likeness("signs", "next_signs").alias("near_next"),
    )
