"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names in mid-sentence and units turn into typed
placeholders, other words into lower case. Windows of template words that a
document shares with a benchmark item are joined by hash. What stands at the
placeholders must then change consistently: a value of the item may turn into
another one, but always into the same one.

Items with fewer than two such windows, because they are short or mostly
placeholders, are also found by their whole sequence of words. Null and empty
texts, and items without a word, match nothing. Repeated documents are reported
under their shared key once.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.texts import Memo, read_table, rows_from_text
from carbonstar.sources.workspace import run_dir, shuffles_freed

WINDOW = 8
#: A fixed number of hash slots tells which windows may be a benchmark's, however large it is.
SLOTS = 1 << 22
#: Units that questions measure in.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l s sec min h hr hrs hour hours day days week weeks year years "
    "% percent usd eur gbp dollar dollars euro euros cent cents mph km/h degree degrees".split()
)
_EDGES = " \"'.,;:!?#$&*|()<>[]{}«»“”-_"
_DIGIT = re.compile(r"\d")
_FACTOR = 0x9E3779B97F4A7C15
_NUMBER, _NAME, _UNIT = "<number>", "<name>", "<unit>"


def _forms(word: str) -> tuple[int, int, bool, bool, bool]:
    """Hashes in mid-sentence and at its start, whether those are placeholders, and whether a sentence ends."""
    plain = word.strip(_EDGES)
    ends = word.endswith((".", "!", "?", ":", "|"))
    low = plain.lower()
    fixed = _NUMBER if _DIGIT.search(plain) else _UNIT if low in UNITS else None
    middle = fixed or (_NAME if plain[:1].isupper() and plain[1:].islower() else low)
    start = fixed or low
    return _hash(middle), _hash(start), middle in (_NUMBER, _NAME, _UNIT), fixed is not None, ends


def _hash(token: str) -> int:
    data = token.encode("utf-8", "surrogatepass")
    return zlib.crc32(data) << 32 | zlib.crc32(data, 0x5EED)


def template_windows(texts: list[str], forms: Memo):
    """Row, position and hash of every window; each word's template hash and whether it is a placeholder; each text's start and words."""
    number: dict[str, int] = {}
    split = [t.split() for t in texts]
    words = np.fromiter((number.setdefault(w, len(number)) for ws in split for w in ws), np.int64)
    facts = [forms[w] for w in number]
    hashes = np.array([f[:2] for f in facts], np.uint64).reshape(-1, 2)
    flags = np.array([f[2:] for f in facts], bool).reshape(-1, 3)
    sizes = np.array([len(ws) for ws in split], np.int64)
    first = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(texts)), sizes)
    opens = np.zeros(len(words), bool)
    opens[1:] = flags[words[:-1], 2]
    opens[first[sizes > 0]] = True
    token = hashes[words, opens.astype(int)]
    slot = flags[words, opens.astype(int)]
    n = max(len(words) - WINDOW + 1, 0)
    total, slots = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for i in range(WINDOW):
        total = total * np.uint64(0x9E3779B97F4A7C15) + token[i : n + i]
        slots += slot[i : n + i]
    total ^= total >> np.uint64(29)
    # Windows stay inside a text, and at least half of one is words.
    good = np.flatnonzero((row[:n] == row[WINDOW - 1 :][:n]) & (slots <= WINDOW // 2)) if n else np.zeros(0, int)
    return row[good], good - first[row[good]], total[good].view(np.int64), token, slot, first, split


def _value(word: str) -> str:
    return word.strip(_EDGES).lower()


def _plain_hash(word: str) -> int:
    """Zero for signs that stand alone."""
    return _hash(value) if (value := _value(word)) else 0


def sequences(words: list[str], lengths: list[int] | None, plain: Memo) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hashes of all sequences of so many words; by default, of the whole text alone."""
    hashes = np.fromiter(map(plain.__getitem__, words), np.uint64, len(words))
    hashes = hashes[hashes != 0]
    # Sums of hashes times rising powers; an odd factor has an inverse, which takes a sequence's place out of its sum.
    powers, inverse = (np.cumprod(np.full(len(hashes) + 1, f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    for n in [len(hashes)] if lengths is None else lengths:
        if 0 < n <= len(hashes):
            total = (sums[n:] - sums[:-n]) * inverse[: len(sums) - n] + np.uint64(n)
            total = (total ^ total >> np.uint64(32)) * np.uint64(_FACTOR)
            yield n, (total ^ total >> np.uint64(29)).view(np.int64)


def _questions(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Rows of (item, template, asked, words, windows): asked is what stands at the placeholders, by word position.

    For a sequence of plain words, `words` is its length, and it counts as one window.
    """
    kind = benchmark.schema[item].dataType.simpleString()
    places = pa.list_(pa.struct([("item_at", pa.int32()), ("window", pa.int64())]))

    def start():
        forms, plain = Memo(_forms), Memo(_plain_hash)

        def work(batch, texts):
            row, at, window, token, slot, first, split = template_windows(texts, forms)
            ends = np.searchsorted(row, np.arange(len(texts) + 1))
            rows, templates, asked, lengths, windows = [], [], [], [], []
            for r, words in enumerate(split):
                if ends[r + 1] - ends[r] < 2:
                    for n, (whole,) in sequences(words, None, plain):
                        rows.append(r)
                        templates.append(int(whole))
                        asked.append([])
                        lengths.append(n)
                        windows.append([{"item_at": 0, "window": int(whole)}])
                if ends[r + 1] == ends[r]:
                    continue
                own = slice(first[r], first[r] + len(words))
                rows.append(r)
                lengths.append(None)
                templates.append(int.from_bytes(hashlib.blake2b(token[own].tobytes(), digest_size=8).digest(), signed=True))
                asked.append([_value(w) if is_slot else None for w, is_slot in zip(words, slot[own], strict=True)])
                found = slice(ends[r], ends[r + 1])
                windows.append([{"item_at": a, "window": w} for a, w in zip(at[found].tolist(), window[found].tolist(), strict=True)])
            columns = [batch.column(item).take(pa.array(rows, pa.int32())), pa.array(templates, pa.int64()), pa.array(asked, pa.list_(pa.string()))]
            columns += [pa.array(lengths, pa.int32()), pa.array(windows, places)]
            return pa.RecordBatch.from_arrays(columns, ["item", "template", "asked", "words", "windows"])

        return work

    schema = f"item {kind}, template bigint, asked array<string>, words int, windows array<struct<item_at:int,window:bigint>>"
    return rows_from_text(benchmark, schema, start, columns=[item], text=text)


def _windows(docs: DataFrame, key: str, text: str, wanted: np.ndarray, lengths: list[int]) -> DataFrame:
    """Rows of (key, doc, at, window, values): values are the window's words at placeholders, and null for the others.

    Sequences of plain words of the given lengths are windows without values.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def start():
        forms, plain = Memo(_forms), Memo(_plain_hash)

        def work(batch, texts):
            row, at, window, _, slot, first, split = template_windows(texts, forms)
            hit = shared.value[window & (SLOTS - 1)]
            row, at, window = row[hit], at[hit], window[hit]
            values = [
                [_value(split[r][p + i]) if slot[first[r] + p + i] else None for i in range(WINDOW)]
                for r, p in zip(row.tolist(), at.tolist(), strict=True)
            ]
            if lengths:  # one place of each sequence is enough
                pairs = [(r, found) for r, words in enumerate(split) for _, found in sequences(words, lengths, plain)]
                pairs = [(r, np.unique(found[shared.value[found & (SLOTS - 1)]])) for r, found in pairs]
                row = np.concatenate([row, *(np.full(len(found), r) for r, found in pairs)])
                window = np.concatenate([window, *(found for _, found in pairs)])
                at = np.append(at, np.zeros(len(row) - len(at), np.int64))
                values += [[]] * (len(row) - len(values))
            columns = [*(batch.column(c).take(pa.array(row)) for c in (key, "_doc")), pa.array(at, pa.int32()), pa.array(window), pa.array(values, pa.list_(pa.string()))]
            return pa.RecordBatch.from_arrays(columns, ["key", "doc", "at", "window", "values"])

        return work

    docs = docs.withColumn("_doc", F.xxhash64(text))
    return rows_from_text(docs, f"key {kind}, doc bigint, at int, window bigint, values array<string>", start, columns=[key, "_doc"], text=text, slice_bytes=1_000_000)


def passages(hits: list[tuple], least: float) -> Iterator[list[list[tuple]]]:
    """Passages with at least `least` windows of an item, as pieces of equal distance to it.

    Hits are (position in the document, position in the item, values). A word
    more or less in the document changes the distance, so besides each distance
    alone, pieces at neighbouring distances that follow each other count together.
    """
    hits = sorted(hits, key=lambda h: h[:2])
    pieces = defaultdict(list)
    for hit in hits:
        pieces[hit[0] - hit[1]].append(hit)
    yield from ([piece] for piece in pieces.values() if len(piece) >= least)
    if len(pieces) == 1:
        return
    # The best chain up to each hit: two points for a window, less one for a changed distance.
    points, before, last = [], [], {}
    for n, (at, item_at, _) in enumerate(hits):
        best, link = 2, None
        for distance in range(at - item_at - WINDOW + 1, at - item_at + WINDOW):
            m = last.get(distance)
            if m is not None and hits[m][0] < at and hits[m][1] < item_at:
                gained = points[m] + (2 if distance == at - item_at else 1)
                if gained > best:
                    best, link = gained, m
        points.append(best)
        before.append(link)
        last[at - item_at] = n
    for n in set(range(len(hits))).difference(before):
        chain = []
        while n is not None:
            if chain and chain[-1][-1][0] - chain[-1][-1][1] == hits[n][0] - hits[n][1]:
                chain[-1].append(hits[n])
            else:
                chain.append([hits[n]])
            n = before[n]
        if len(chain) > 1 and sum(map(len, chain)) >= least:
            yield [piece[::-1] for piece in reversed(chain)]


def _said(pieces: list[list[tuple]]) -> frozenset:
    """(position in the item, value, whether an edit may have cut the value) of a passage's placeholders."""
    said = set()
    for piece in pieces:
        edges = (piece[0][1], piece[-1][1] + WINDOW - 1) if len(pieces) > 1 else ()
        said.update((at + i, v, at + i in edges) for _, at, values in piece for i, v in enumerate(values) if v is not None)
    return frozenset(said)


def _passages(hits: DataFrame, share: float) -> DataFrame:
    """Rows of (key, template, of, n_windows, said) for the passages in each row's hits."""
    kind = hits.schema["key"].dataType.simpleString()
    value = pa.struct([("place", pa.int32()), ("value", pa.string()), ("edge", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, values = [], [], []
            for r, (of, found) in enumerate(zip(batch.column("of").to_pylist(), batch.column("hits").to_pylist(), strict=True)):
                found = [(h["at"], h["item_at"], h["values"]) for h in found]
                for n, said in {(sum(map(len, p)), _said(p)) for p in passages(found, share * of)}:
                    rows.append(r)
                    counts.append(n)
                    values.append([dict(zip(("place", "value", "edge"), v, strict=True)) for v in sorted(said)])
            columns = [batch.column(c).take(pa.array(rows, pa.int32())) for c in ("key", "template", "of")]
            columns += [pa.array(counts, pa.int64()), pa.array(values, pa.list_(value))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "template", "of", "n_windows", "said"])

    schema = f"key {kind}, template bigint, of int, n_windows bigint, said array<struct<place:int,value:string,edge:boolean>>"
    return hits.select("key", "template", "of", "hits").mapInArrow(run, schema)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.5, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """Documents with at least `share` of an item's windows, or all of its words, in one passage.

    Returns (key, item, n_windows, share, same_values); same_values is false for
    questions with changed numbers, names or units. Of items with equal templates,
    a passage names the one with its own values, or else the smallest that it can
    come from.
    """
    questions = _questions(benchmark, item, text)
    lengths = [r["words"] for r in questions.where("words is not null").select("words").distinct().collect()]
    windows = questions.select("template", F.size("windows").alias("of"), F.inline("windows")).distinct()
    slots = windows.select((F.col("window").bitwiseAND(SLOTS - 1)).alias("slot")).distinct().toPandas()
    wanted = np.zeros(SLOTS, bool)
    wanted[slots.slot.to_numpy(np.int64)] = True
    hits = _windows(docs, key, text, wanted, lengths).join(windows, "window").groupBy("key", "doc", "template", "of")
    hits = hits.agg(F.collect_set(F.struct("at", "item_at", "values")).alias("hits"))
    found = _passages(hits.where(F.size(F.array_distinct("hits.item_at")) >= share * F.col("of")), share)
    versions = questions.groupBy("template", "asked").agg(F.min("item").alias("item"))
    pairs = F.transform("said", lambda s: F.struct(F.get("asked", s["place"]).alias("asked"), s["value"].alias("value"), s["edge"].alias("edge")))
    found = found.join(versions, "template").withColumn("pairs", pairs)
    whole = F.array_distinct(F.filter("pairs", lambda p: ~p["edge"]))
    found = found.where(F.size(whole) == F.size(F.array_distinct(F.transform(whole, lambda p: p["asked"]))))
    found = found.withColumn("same_values", F.forall("pairs", lambda p: p["asked"] == p["value"]))
    named = F.min(F.struct((~F.col("same_values")).alias("changed"), "item")).alias("named")
    found = found.groupBy("key", "template", "of", "n_windows", "said").agg(named).select("*", "named.item", (~F.col("named.changed")).alias("same_values"))
    best = F.max_by(F.struct("n_windows", "same_values", (F.col("n_windows") / F.col("of")).alias("share")), F.struct("n_windows", "same_values"))
    return found.groupBy("key", "item").agg(best.alias("best")).select(
        F.col("key").alias(key), F.col("item").alias(item), "best.n_windows", "best.share", "best.same_values"
    )


def leaks_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in the documents of a folder."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item is found."""
    spark = docs.sparkSession
    folder = run_dir(spark, "leaks")
    # Written first, so that Spark knows their size and need not shuffle the documents if there are few.
    with shuffles_freed(spark):
        find_leaks(docs, benchmark, key=key).select(F.col(key).alias("_leak")).distinct().write.parquet(folder)
    leaks = spark.read.parquet(folder)
    return docs.join(leaks, F.col(key).eqNullSafe(F.col("_leak")), "left_anti")
