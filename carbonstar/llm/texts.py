"""Running Python text code over Arrow batches, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes handed to Python code at once; a longer text makes a slice of its own.
SLICE_BYTES = 4_000_000

_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
}

#: Bits of a table that marks hashes: 16 MB, however many there are.
BITS = 1 << 27


class Memo(dict):
    """Remembers `compute(key)` for up to `limit` keys, then starts afresh."""

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of BITS bits in which those of the single column of `hashes` are set. Full tables mark everything."""
    found = hashes.select((F.pmod(hashes[0], F.lit(BITS)) + 1).alias("bit"))  # buckets of 32,768 bits, both counted from 1
    found = found.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros((BITS // 32_768, 4096), np.uint8)
    for row in found.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % BITS
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most `max_bytes` of text each, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    return [x or "" for x in batch.column(text).to_pylist()]


def add_from_text(
    docs: DataFrame,
    fields: dict[str, str],
    start: Callable[[], Callable[[list[str]], Sequence]],
    keep: Sequence[str] | None = None,
    text: str = "text",
    key: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns that Python code derives from each text.

    `fields` maps new columns to Spark types. `start` runs once per task and
    returns the function from a list of texts to one sequence per new column;
    with `key`, that column's values are its second argument.
    All columns in `keep` (by default, every column) stay; a column with the
    name of a new one is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in fields or c == text]
    source = docs.select(*dict.fromkeys([*kept, text, *([key] if key else [])]))
    kept = [c for c in kept if c not in fields]
    added = ", ".join(f"`{name}` {kind}" for name, kind in fields.items())
    schema = StructType([source.schema[c] for c in kept] + StructType.fromDDL(added).fields)
    types = [_ARROW[kind] for kind in fields.values()]
    names = [*kept, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                results = work(texts_of(part, text), *([part.column(key).to_pylist()] if key else []))
                columns = [part.column(c) for c in kept]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(results, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, schema)


def rows_from_text(
    docs: DataFrame,
    schema: str,
    start: Callable[[], Callable[[pa.RecordBatch, list[str]], pa.RecordBatch | None]],
    columns: Sequence[str] = (),
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
    combine: Callable[[Iterator], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Any number of rows from each slice of texts; `start` as in `add_from_text`.

    `combine` turns all that the slices of a task gave into its rows.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator:
        work = start()
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                out = work(part, texts_of(part, text))
                if out is not None and out.num_rows:
                    yield out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return combine(made(batches))

    return docs.select(*dict.fromkeys([*columns, text])).mapInArrow(run, schema)
