"""Unicode normal form of free text, and time buckets in UTC.

Two strings name the same thing when their normal forms are equal: Unicode NFKC,
then case folding, then every run of white space made one space, then edge spaces
removed. Spark has no NFKC or full case folding, so the normal form is computed
on Arrow batches inside the tasks; everything around it stays in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACE_RUN = re.compile(r"\s+")

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def normal_form_of(text):
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _SPACE_RUN.sub(" ", folded).strip()


@pandas_udf(StringType())
def _normal_form(texts: pd.Series) -> pd.Series:
    return pd.Series([normal_form_of(t) for t in texts], dtype="object")


def normal_form(col: Column) -> Column:
    """NFKC, case-folded, white space runs collapsed and trimmed; null stays null."""
    return _normal_form(col)


def genre_key(col: Column) -> Column:
    """Genre grouping key: edge white space removed and lower-cased; blank becomes null."""
    trimmed = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def is_blank(col: Column) -> Column:
    """Null, empty or only white space, which includes the four separators U+001C to U+001F."""
    return col.isNull() | ~col.rlike(r"(?U)[^\s\x1c-\x1f]")
