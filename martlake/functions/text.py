"""Free-text clean-up that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC of free text such as names.

    Spark has no built-in normaliser, so this is an Arrow-batched pandas UDF.
    Use it on output columns only, never on join or grouping keys, where the
    literal-map label lookup of ``labels`` is the JVM-side path.
    """
    return _nfc(col)


def collapse_spaces(col: Column) -> Column:
    """Trim and collapse inner runs of spaces to one."""
    return F.trim(F.regexp_replace(col, " {2,}", " "))
