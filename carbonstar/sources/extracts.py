"""Source extracts under their own paths and column names.

A mapping binds the inventory's tables to the files and headers of the source
systems, so nothing has to be renamed before it is loaded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.sources.csv import read_text_table
from carbonstar.sources.star import RAW_COLUMNS, RAW_TYPES, RawStar, Star, type_star


@dataclass(frozen=True)
class Extract:
    """Where a table's extract lies, and its header for each of our columns.

    Columns that the mapping leaves out are null. With `line_breaks`, quoted
    values may hold line breaks; each file is then read by one task, so large
    extracts should come in several files.
    """

    path: str
    columns: Mapping[str, str]
    line_breaks: bool = True


def read_extract(spark: SparkSession, table: str, extract: Extract) -> DataFrame:
    """The table's raw columns under our names, keys and times typed; unknown names and headers are errors."""
    unknown = set(extract.columns) - set(RAW_COLUMNS[table])
    if unknown:
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}")
    source = read_text_table(spark, extract.path, line_breaks=extract.line_breaks, escape='"')
    missing = set(extract.columns.values()) - set(source.columns)
    if missing:
        raise ValueError(f"{extract.path} has no header {', '.join(sorted(missing))}")

    def bound(name: str):
        kind = RAW_TYPES.get(name, "string")
        if name not in extract.columns:
            return F.lit(None).cast(kind).alias(name)
        header = extract.columns[name].replace("`", "``")
        return F.col(f"`{header}`").try_cast(kind).alias(name)

    return source.select(*map(bound, RAW_COLUMNS[table]))


def load_extracts(spark: SparkSession, extracts: Mapping[str, Extract], cache: bool = False) -> Star:
    """The typed star over mapped extracts; each table is read on first use."""
    return type_star(RawStar(spark, lambda table: read_extract(spark, table, extracts[table])), cache=cache)
