"""Text keys for merging spellings of the same value."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _canonical(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower(),
        na_action="ignore",
    )


def canonical_key(text: str | Column) -> Column:
    """Surrounding white space removed, Unicode NFC form, lower case; null stays null.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched
    pandas UDF. Callers apply it to distinct values (after an aggregation),
    not to every fact.
    """
    return _canonical(F.col(text) if isinstance(text, str) else text)
