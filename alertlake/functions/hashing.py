"""Fingerprints: the row fingerprint of the gold load, its null-safe variant,
and the content id of alerts that carry no id."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, FloatType, StringType

from alertlake.functions.canonical_json import content_id

FINGERPRINT_SEPARATOR = "||"


def _double_text(c: Column) -> Column:
    """Shortest round-trip decimal text with at least one decimal digit.

    Spark's cast prints very large and very small doubles in E notation; those
    go through an exact decimal whose trailing zeros are trimmed instead.
    """
    plain = c.cast("string")
    dec = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E") & dec.isNotNull(), trimmed).otherwise(plain)


def text_form(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return _double_text(c)
    return c.cast("string")


def row_fingerprint(df: DataFrame, columns: list[str], separator: str = FINGERPRINT_SEPARATOR) -> Column:
    """SHA-256 hex of the non-null text forms joined by ``separator``.

    Nulls are skipped, so ``(a, null, b)`` and ``(null, a, b)`` share an id;
    this keeps ids compatible with tables loaded before. Timestamps print in
    the session zone, so sessions pin UTC.
    """
    return F.sha2(F.concat_ws(separator, *[text_form(df, c) for c in columns]), 256)


def null_safe_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 hex of the JSON array of text forms: nulls keep their place,
    so rows hash alike exactly when they are equal column by column."""
    return F.sha2(F.to_json(F.array(*[text_form(df, c) for c in columns])), 256)


@pandas_udf(StringType())
def _content_id_udf(texts: pd.Series) -> pd.Series:
    return texts.map(content_id)


def content_hash(raw_json: Column) -> Column:
    """16-hex content id of a JSON value given as text (canonical form: keys
    sorted, fixed spacing, ASCII escapes, numbers as written).

    The canonical text needs a recursive walk with sorted keys, which Spark's
    JSON functions cannot produce, so this runs as an Arrow-batched UDF. Only
    alerts without an id are hashed.
    """
    return _content_id_udf(raw_json)
