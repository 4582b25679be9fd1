"""Cleaning event text for grouping.

Spark has no Unicode normalisation function, so cleaning runs in a vectorised
pandas UDF. Event text has few distinct values per Arrow batch, so each batch
cleans its distinct values once and maps them back; pure-ASCII text skips the
normalisation step.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_value(value: str | None) -> str | None:
    """Trim, collapse white-space runs to one space, compose (NFC); '' -> None."""
    if value is None:
        return None
    collapsed = " ".join(value.split())
    if not collapsed.isascii():
        collapsed = unicodedata.normalize("NFC", collapsed)
    return collapsed or None


def fold_value(value: str | None) -> str | None:
    """The cleaned value lower-cased: the grouping key of a place name."""
    cleaned = clean_value(value)
    return None if cleaned is None else cleaned.lower()


def _map_distinct(series: pd.Series, fn) -> pd.Series:
    codes, uniques = pd.factorize(series, use_na_sentinel=True)
    mapped = [fn(v) for v in uniques]
    out = pd.Series([None] * len(series), index=series.index, dtype=object)
    valid = codes >= 0
    if valid.any():
        lookup = pd.Series(mapped, dtype=object)
        out[valid] = lookup.iloc[codes[valid]].to_numpy()
    return out


@F.pandas_udf(T.StringType())
def _clean_udf(values: pd.Series) -> pd.Series:
    return _map_distinct(values, clean_value)


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return _map_distinct(values, fold_value)


def clean_text(col: Column) -> Column:
    """Trimmed, whitespace-collapsed, NFC text; null and empty give null."""
    return _clean_udf(col)


def location_key(col: Column) -> Column:
    """Grouping key of a place name: cleaned text, lower-cased."""
    return _fold_udf(col)


def or_empty(col: Column) -> Column:
    """Null text as ''."""
    return F.coalesce(col, F.lit(""))


def blank_to_null(col: Column) -> Column:
    """'' as null, other text unchanged."""
    return F.when(col != F.lit(""), col)
