"""Semicolon-separated UTF-8 extracts, as the inventory's source files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_table(spark: SparkSession, path: str, line_breaks: bool = False, escape: str = "\\") -> DataFrame:
    """Read a ';'-separated UTF-8 file (or folder) with a header, every column text.

    Columns are bound by header name, so callers select them by name whatever
    order they were written in. Values keep their surrounding spaces; an empty
    field reads as null. Quoted fields may hold line breaks only with
    `line_breaks`, which reads each file in one task. `escape` stands before a
    quote inside a quoted field; '"' reads doubled quotes.
    """
    return (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", line_breaks)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_text_table(df: DataFrame, path: str, escape: str = "\\") -> None:
    """Write a DataFrame as ';'-separated UTF-8 text with a header.

    Integers are written in plain decimal digits and null as an empty field.
    """
    df.select([F.col(c).cast("string").alias(c) for c in df.columns]).write.mode(
        "errorifexists"
    ).option("header", True).option("sep", ";").option("encoding", "UTF-8").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).option("nullValue", "").option(
        "emptyValue", ""
    ).option("escape", escape).csv(path)
