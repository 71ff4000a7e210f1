"""Training order: token sequences shuffled once, in fixed-stride shards.

Texts become token ids, cut into sequences of equal length. Every sequence has a
rank, and a keyed permutation of the ranks gives its slot in the training order:
a Feistel network over the next power of four, walked until it lands inside.
Shards hold consecutive slots, each at a fixed stride, so a reader finds slot
`s` by arithmetic and resumes anywhere with one seek.

An empty or null text is one sequence that holds just the end mark. Repeated
rows have sequences of their own. An empty table gives no shards.
"""

from __future__ import annotations

import base64
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.texts import read_table, rows_from_text
from carbonstar.sources.workspace import run_dir, shuffles_freed

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of blanks that the pattern would search too long.
_BLANKS = re.compile(r"[^\S\x1c-\x1f]{500,}")
ROUNDS = 6


def permute(ranks: np.ndarray, n: int, key: int) -> np.ndarray:
    """Each rank's place in a keyed permutation of 0 to n - 1."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = np.asarray(ranks).astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> shift, out[outside] & mask
        for i in range(ROUNDS):
            mixed = right + np.uint64((key * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 % 2**64)
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        out[outside] = (left << shift) | right
        outside = out >= n
    return out.astype(np.int64)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A byte-pair vocabulary; by default, the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_encoder(ranks: dict[bytes, int]):
    """Text to token ids as bytes."""
    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    kind = np.uint16 if len(ranks) < 2**16 else np.uint32
    whole = tiktoken.Encoding("blanks", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def packed(tokens: list[int]) -> bytes:
        return np.array(tokens, kind).tobytes()

    def encode(text: str) -> bytes:
        out, at = [], 0
        for run in _BLANKS.finditer(text):
            # The pattern leaves a run's last blank to the word after it, and makes one piece of the others.
            end = run.end() - (run.end() < len(text))
            out += [packed(encoding.encode_ordinary(text[at : run.start()])), packed(whole.encode_ordinary(text[run.start() : end]))]
            at = end
        return b"".join([*out, packed(encoding.encode_ordinary(text[at:]))])

    return encode, np.array([len(ranks)], kind).tobytes()


def sequences(docs: DataFrame, ranks: dict[bytes, int], length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of (key, part, n_tokens, tokens): ids as bytes, padded with the end mark to `length`."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()

    def start():
        encode, mark = token_encoder(shared.value)
        stride = length * len(mark)

        def work(batch, texts):
            rows, parts, sizes, tokens = [], [], [], []
            for i, t in enumerate(texts):
                data = encode(t) + mark
                for part, at in enumerate(range(0, len(data), stride)):
                    cut = data[at : at + stride]
                    rows.append(i)
                    parts.append(part)
                    sizes.append(len(cut) // len(mark))
                    tokens.append(cut + mark * (length - sizes[-1]))
            return pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(rows, pa.int64())), pa.array(parts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(tokens, pa.binary())],
                [key, "part", "n_tokens", "tokens"],
            )

        return work

    return rows_from_text(docs, f"`{key}` {kind}, part int, n_tokens int, tokens binary", start, columns=[key], text=text)


def write_training_order(rows: DataFrame, path: str, order: int = 0, shard_slots: int = 16_384, passes: int = 3) -> DataFrame:
    """Write `rows`, which have equally long `tokens`, as shards; return where each row went.

    The rows are staged first: a row's rank is its place in the staged files, so
    that repeated tasks see the same ranks. A shard appears under its name only
    when it is whole. Each task writes one shard, so choose `shard_slots` by what a
    task should take. The shards are written in several passes, each over a range
    of slots, so that only a part of the rows is shuffled at once. The result has the other columns of `rows`, slot, shard
    and byte_offset.
    """
    spark = rows.sparkSession
    rows.write.option("compression", "zstd").parquet(f"{path}/staged")
    staged = spark.read.parquet(f"{path}/staged").withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    files = staged.groupBy("_file").agg(F.count("*").alias("n")).orderBy("_file").collect()
    ends = np.cumsum([r["n"] for r in files], dtype=np.int64)
    n = int(ends[-1]) if len(ends) else 0
    first = {r["_file"]: int(e - r["n"]) for r, e in zip(files, ends, strict=True)}
    others = [c for c in rows.columns if c != "tokens"]

    @F.pandas_udf("bigint")
    def slot(file, row):
        import pandas as pd

        return pd.Series(permute(file.map(first).to_numpy(np.int64) + row.to_numpy(np.int64), n, order))

    shards = -(-n // shard_slots)
    placed = staged.select(*others, "tokens", slot("_file", "_row").alias("slot"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_slots).cast("int"))
    names = [*others, "slot", "shard", "byte_offset"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{path}/shards")
        store.create_dir(root)
        shard, part, out = None, "", None

        def close():
            if out:
                out.close()
                store.move(part, f"{root}/{shard:08d}.bin")

        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            tokens = batch.column("tokens")
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b and numbers[a] != shard:
                    close()
                    shard, part = int(numbers[a]), f"{root}/{uuid.uuid4().hex}.part"
                    out = store.open_output_stream(part, compression=None)
                if a < b:
                    out.write(b"".join(tokens.slice(a, b - a).to_pylist()))
            stride = len(tokens[0].as_py()) if len(tokens) else 0
            offset = pa.array((batch.column("slot").to_numpy() % shard_slots) * stride, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-1]), offset], names)
        close()

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name != "tokens")
    bounds = [shards * i // passes for i in range(passes)] + [max(shards, 1)]
    for low, high in zip(bounds, bounds[1:], strict=False):
        if low < high:
            ordered = placed.where((F.col("shard") >= low) & (F.col("shard") < high)).repartitionById(high - low, F.col("shard") - low).sortWithinPartitions("slot")
            with shuffles_freed(spark):
                ordered.mapInArrow(write, f"{kept}, byte_offset bigint").write.mode("append").parquet(f"{path}/places")
    head = staged.select(F.length("tokens")).first()
    store, root = fs.FileSystem.from_uri(path)
    with store.open_output_stream(f"{root}/order.json") as out:
        out.write(json.dumps({"sequences": n, "shard_slots": shard_slots, "stride": head[0] if head else 0, "order": order}).encode())
    return spark.read.parquet(f"{path}/places")


def read_training_order(path: str, start: int = 0) -> Iterator[bytes]:
    """Token bytes of each slot from `start` on, read in sequence."""
    store, root = fs.FileSystem.from_uri(path)
    facts = json.loads(store.open_input_stream(f"{root}/order.json").read())
    while start < facts["sequences"]:
        with store.open_input_file(f"{root}/shards/{start // facts['shard_slots']:08d}.bin") as file:
            file.seek(start % facts["shard_slots"] * facts["stride"])
            while tokens := file.read(facts["stride"]):
                yield tokens
                start += 1


def training_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every document of the folder's `documents` in training order; list each sequence's place."""
    rows = sequences(read_table(spark, root, "documents"), read_ranks(), length=256)
    return write_training_order(rows, run_dir(spark, "training_order"))
