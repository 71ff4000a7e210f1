"""Removing passages that an earlier document already holds, by longest previous factors.

The longest previous factor at a byte is the longest string that starts there
and also starts in an earlier document. In suffix order, the nearest suffixes of
earlier documents share it. Where it has at least `length` bytes, those bytes
are copies and go; the first document keeps them. Only that much of a suffix is
compared. Among suffixes that agree so far, documents stay in order, so one with
an earlier document before it is a copy.

Suffixes that start with the same `length` bytes also hold the same first short
string, in a fixed order of all short strings that puts frequent ones last. They
are dealt by it: neighbouring suffixes mostly share it and travel as one run of
text. Each task sorts the suffixes of its runs. Equal runs in a slice of the texts
are settled there, so common passages don't pile up in one task.

Matches never cross documents, and strings are judged on the texts as they were.
Null and empty texts have nothing to remove. Keys are whole numbers and give the
order; rows without one come last. Rows with equal keys count as one document,
so they keep what only they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.texts import add_from_text, read_table, slices
from carbonstar.sources.workspace import run_dir, shuffles_freed

#: Bytes of the short strings by which suffixes are dealt.
SHORT = 8
#: Hash slots in which short strings are counted; one is frequent if it has this many times the average.
SLOTS, OFTEN = 1 << 20, 16
#: Bytes of runs that one task sorts at once, on average.
SORT_BYTES = 10_000_000
#: The order of rows without a key.
LAST = (1 << 63) - 1
#: Places of different texts with one key lie this far apart.
APART = 1 << 38
_ROOM = 64


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes after each other, with some room at the end, and where each begins."""
    data = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join([*data, bytes(_ROOM)]), np.uint8), np.cumsum([0, *map(len, data)])


def _words(data: np.ndarray, offset: int = 0) -> np.ndarray:
    """The eight bytes from each byte on, as a number."""
    return np.ndarray((len(data) - _ROOM,), "<u8", data, offset, (1,))


def short_hashes(data: np.ndarray) -> np.ndarray:
    """31 bits for the short string at each byte."""
    words = _words(data)
    return ((words ^ (words >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.uint32)


def runs(data: np.ndarray, starts: np.ndarray, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes with the same first short string: its hash, the first suffix and their number."""
    n = len(data) - _ROOM
    if n < length:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = short_hashes(data)
    least |= frequent[least & np.uint32(SLOTS - 1)].astype(np.uint32) << np.uint32(31)
    held, window = 1, length - SHORT + 1
    while held < window:
        step = min(held, window - held)
        least = np.minimum(least[:-step], least[step:])
        held += step
    # A suffix counts if its first `length` bytes lie inside its text.
    change = np.zeros(len(least) + 1, np.int64)
    np.add.at(change, np.minimum(starts[:-1], len(least)), 1)
    np.add.at(change, np.clip(starts[1:] - length + 1, starts[:-1], len(least)), -1)
    whole = np.cumsum(change[:-1]) > 0
    same = np.zeros(len(least) + 1, bool)  # as the suffix before
    same[1:-1] = whole[1:] & whole[:-1] & (least[1:] == least[:-1])
    at = np.flatnonzero(whole & ~same[:-1])
    return least[at], at, np.flatnonzero(whole & ~same[1:]) - at + 1


def gathered(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings of `sizes` bytes at the given places, after each other, and where each begins."""
    ends = np.cumsum(np.append(0, sizes))
    return data[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])], ends


def frequent_shorts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Which hash slots hold frequent short strings, and the number of all bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                data, _ = joined(part.column("text"))
                size += len(data) - _ROOM
                counts += np.bincount(short_hashes(data) & np.uint32(SLOTS - 1), minlength=SLOTS)
        # What a task leaves out is too little to make a slot frequent.
        often = np.flatnonzero(counts > max(1, OFTEN * size // SLOTS // 2))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(often, -1)), pa.array(np.append(counts[often], size))], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    size = int(counted.n[counted.slot < 0].sum())
    frequent = np.zeros(SLOTS, bool)
    frequent[counted.slot[(counted.slot >= 0) & (counted.n * SLOTS >= OFTEN * size)].to_numpy()] = True
    return frequent, size


_FIELDS = (np.int64, np.int64, np.int32, np.int32)


def packed(text: np.ndarray, *fields: np.ndarray) -> tuple[int, int, bytes]:
    """Runs as compressed bytes, with their number and the bytes before compression."""
    data = b"".join([*(f.astype(t).tobytes() for f, t in zip(fields, _FIELDS, strict=True)), text.tobytes()])
    return len(fields[0]), len(data), pa.Codec("zstd", 1).compress(data, asbytes=True)


def unpacked(n: int, size: int, data: bytes) -> list[np.ndarray]:
    data, out, at = pa.Codec("zstd").decompress(data, size, asbytes=True), [], 0
    for kind in _FIELDS:
        out.append(np.frombuffer(data, kind, n, at))
        at += out[-1].nbytes
    return [np.frombuffer(data, np.uint8, offset=at), *out]


def deal(docs: DataFrame, length: int, frequent: np.ndarray, bins: int) -> DataFrame:
    """Rows of (bin, n, size, runs). A run that the slice holds in an earlier document goes without its text."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.take(pa.array(np.argsort(part.column("order").to_numpy(), kind="stable")))
                data, starts = joined(part.column("text"))
                order, base = part.column("order").to_numpy(), part.column("base").to_numpy()
                short, at, suffixes = runs(data, starts, length, shared.value)
                if not len(at):
                    continue
                row = np.searchsorted(starts, at, side="right") - 1
                text, ends = gathered(data, at, suffixes + length - 1)
                strings = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])
                _, first, code = np.unique(strings.dictionary_encode().indices.to_numpy(), return_index=True, return_inverse=True)
                bytes_ = np.where(order[row] > order[row[first[code]]], 0, suffixes + length - 1)
                dealt = (short % bins).astype(np.int64)
                by_bin = np.argsort(dealt, kind="stable")
                cuts = np.append(np.flatnonzero(np.diff(dealt[by_bin], prepend=-1)), len(at))
                rows = []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    of = by_bin[a:b]
                    places = base[row[of]] + at[of] - starts[row[of]]
                    rows.append((dealt[of[0]], *packed(gathered(data, at[of], bytes_[of])[0], order[row[of]], places, suffixes[of], bytes_[of])))
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["bin", "n", "size", "runs"])

    return docs.mapInArrow(run, "bin bigint, n int, size int, runs binary")


def copied(text: np.ndarray, begins: np.ndarray, order: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """For every suffix of every run, whether its first `length` bytes also start in an earlier document.

    Run i has its text from begins[i] on; runs come in the order of their documents.
    """
    ends = np.cumsum(suffixes)
    at = np.repeat(begins - ends + suffixes, suffixes) + np.arange(ends[-1] if len(ends) else 0)
    order, out = np.repeat(order, suffixes), np.zeros(len(at), bool)
    data = np.concatenate([text, np.zeros(_ROOM, np.uint8)])
    # Suffixes need a place in the suffix order if another document has their checksum.
    words, check = np.ascontiguousarray(_words(data)), np.zeros(len(at), np.uint64)
    for offset, factor in ((0, 0x9E3779B97F4A7C15), ((length - 8) // 2, 0x94D049BB133111EB), (length - 8, 0xBF58476D1CE4E5B9)):
        check += words[at + offset] * np.uint64(factor)
    check ^= check >> np.uint64(32)
    ordered = np.sort(check)
    marked = np.zeros(1 << 24, bool)
    marked[ordered[1:][ordered[1:] == ordered[:-1]] & np.uint64(len(marked) - 1)] = True
    left = np.flatnonzero(marked[check & np.uint64(len(marked) - 1)])
    if len(left):
        left = left[np.argsort(check[left])]
        group = np.flatnonzero(np.append(True, check[left[1:]] != check[left[:-1]]))
        several = np.minimum.reduceat(order[left], group) != np.maximum.reduceat(order[left], group)
        left = np.sort(left[np.repeat(several, np.diff(np.append(group, len(left))))])
    if len(left):
        strings = np.lib.stride_tricks.sliding_window_view(data, length)[at[left]].view(f"S{length}").ravel()
        suffix_order = np.argsort(strings, kind="stable")
        strings, documents = strings[suffix_order], order[left][suffix_order]
        opens = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
        first = np.repeat(documents[opens], np.diff(np.append(opens, len(left))))
        out[left[suffix_order[documents > first]]] = True
    return out


def find_copies(group: pa.Table, length: int) -> pa.Table:
    """(order, start, end) of the copied parts in the runs of one bin."""
    parts = [unpacked(*row) for row in zip(*(group[c].to_pylist() for c in ("n", "size", "runs")), strict=True)]
    text, order, place, suffixes, size = (np.concatenate(x) for x in zip(*parts, strict=True))
    begins = np.cumsum(size.astype(np.int64)) - size
    known = size == 0
    by_order = np.flatnonzero(~known)
    by_order = by_order[np.argsort(order[by_order], kind="stable")]
    found = copied(text, begins[by_order], order[by_order], suffixes[by_order].astype(np.int64), length)
    run = np.repeat(by_order, suffixes[by_order])
    ends = np.cumsum(suffixes[by_order].astype(np.int64))
    offset = np.arange(len(run)) - np.repeat(ends - suffixes[by_order], suffixes[by_order])
    follows = np.append(False, found[1:] & found[:-1] & (run[1:] == run[:-1]))
    opens = np.flatnonzero(found & ~follows)
    closes = np.flatnonzero(found & ~np.append(follows[1:], False))
    starts = np.concatenate([place[known], place[run[opens]] + offset[opens]])
    last = np.concatenate([place[known] + suffixes[known] - 1, place[run[closes]] + offset[closes]])
    return pa.table([np.concatenate([order[known], order[run[opens]]]), starts, last + length], ["order", "start", "end"])


def without(data: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int]:
    """The bytes outside all the parts, and the number of gaps."""
    kept, at, gaps = [], 0, 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        if start > at or not gaps:
            kept.append(data[at:start])
            gaps += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), gaps


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every row: kept is the UTF-8 text without what earlier documents hold.

    It may cut through characters.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(key).cast("bigint"), F.lit(LAST))
    repeated = not docs.groupBy(order).count().where("count > 1").isEmpty()
    base = F.pmod(F.xxhash64(text), F.lit(1 << 24)) * APART if repeated else F.lit(0).cast("bigint")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), order.alias("order"), base.alias("base"))
    frequent, size = frequent_shorts(rows)
    dealt = deal(rows.select("text", "order", "base"), length, frequent, 4 * size // SORT_BYTES + 1)
    path = run_dir(spark, "repeats")
    with shuffles_freed(spark):
        dealt.groupBy("bin").applyInArrow(lambda group: find_copies(group, length), "order bigint, start bigint, end bigint").write.parquet(path)
    spans = spark.read.parquet(path).groupBy("order").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def start():
        def work(texts, found):
            kept, gaps, sizes = [], [], []
            for text, parts in zip(texts, found, strict=True):
                data = text.encode("utf-8", "surrogatepass")
                rest, n = without(data, parts["start"], parts["end"]) if parts["start"] else (data, 0)  # null without copies
                kept.append(rest)
                gaps.append(n)
                sizes.append(len(data))
            return [sizes, [a - len(b) for a, b in zip(sizes, kept, strict=True)], gaps, kept]

        return work

    inside = F.filter("spans", lambda s: (s["start"] >= F.col("base")) & (s["start"] < F.col("base") + APART))
    starts, ends = F.transform(inside, lambda s: s["start"] - F.col("base")), F.transform(inside, lambda s: s["end"] - F.col("base"))
    parts = F.struct(starts.alias("start"), ends.alias("end"))
    found = rows.join(spans, "order", "left").select("key", "text", parts.alias("parts"))
    fields = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    return add_from_text(found, fields, start, keep=["key"], key="parts").withColumnRenamed("key", key)


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """What every document of the folder's `documents` keeps without passages of 50 bytes from earlier ones."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
