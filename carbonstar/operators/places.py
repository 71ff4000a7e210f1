"""Cities and destinations as comparable keys, and misspelt keys near known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.functions.text import canonical_key


def trip_places(mission: DataFrame) -> DataFrame:
    """The distinct destination keys of every trip: mission_id, place (null where a row names none)."""
    return mission.select("mission_id", canonical_key("destination").alias("place")).distinct()


def _without(word: str, at: Column) -> Column:
    """The word without its character number `at`; the whole word for 0."""
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))


def _shortened(words: DataFrame, word: str, at: str) -> DataFrame:
    """Each word once as it is (`at` 0) and once without each of its characters, as a hash of what is left."""
    forms = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(i.alias(at), F.xxhash64(_without(word, i)).alias("form")))
    return words.withColumn("_form", F.explode(forms)).select(*words.columns, f"_form.{at}", "_form.form")


def one_edit_apart(left: DataFrame, a: str, right: DataFrame, b: str) -> DataFrame:
    """Pairs of different words that one edit turns into each other.

    An edit adds, leaves out or replaces one character (code point), or swaps two
    neighbours. Words that close share a form with at most one character left out,
    so an equi-join on those forms finds every pair without comparing all words.
    Both sides hold distinct words; the columns of both are returned.
    """
    i, j = F.col("_i"), F.col("_j")
    removed = F.substring(a, i, F.lit(1)) == F.substring(b, j, F.lit(1))
    is_edit = (i == 0) | (j == 0) | (i == j) | ((F.abs(i - j) == 1) & removed)
    pairs = _shortened(left, a, "_i").join(_shortened(right, b, "_j"), "form")
    close = pairs.where((_without(a, i) == _without(b, j)) & is_edit & (F.col(a) != F.col(b)))
    return close.select(*left.columns, *right.columns).dropDuplicates([a, b])
