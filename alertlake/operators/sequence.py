"""Previous-value lookups along a key's time order that survive hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a location polled continually (a tenth of the log, or more) would
then be sorted by a single core. Here the window runs per (key, time bucket),
so a hot key is spread over as many tasks as it has buckets. The first row of
each bucket takes its previous value from the last row of the key's previous
non-empty bucket, found over the bucket summaries (one row per key and
bucket, a small table) with a second window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame, key: str, order: str, value: str, bucket: Column, out: str = "previous", ascending: bool = True
) -> DataFrame:
    """Adds ``out``: ``value`` of the row before, by ``order``, within ``key``.

    ``order`` must be unique within a key. ``bucket`` is a coarse, monotone
    function of ``order`` (for example its day) that splits hot keys. With
    ``ascending=False`` the order is reversed, giving the next value."""
    b = "_bucket"
    with_b = df.withColumn(b, bucket)
    o = F.col(order) if ascending else F.col(order).desc()
    ob = F.col(b) if ascending else F.col(b).desc()
    w = Window.partitionBy(key, b).orderBy(o)
    local = with_b.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    wk = Window.partitionBy(key).orderBy(ob)
    last_of = F.max_by if ascending else F.min_by
    carried = (
        with_b.groupBy(key, b)
        .agg(last_of(F.col(value), F.col(order)).alias("_last"))
        .select(key, b, F.lag("_last").over(wk).alias("_carry"), (F.row_number().over(wk) > 1).alias("_carry_exists"))
    )
    joined = local.join(carried, [key, b], "left")
    first_in_bucket = F.col("_rn") == 1
    return (
        joined.withColumn(out, F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_prev")))
        .withColumn("_has_previous", F.when(first_in_bucket, F.col("_carry_exists")).otherwise(F.lit(True)))
        .drop("_prev", "_rn", "_carry", "_carry_exists", b)
    )


def running_total(df: DataFrame, key: str, order: str, value: Column, bucket: Column, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of ``key`` up to this one, by
    ``order``. ``order`` and ``bucket`` are as for ``previous_value``."""
    b = "_bucket"
    with_b = df.withColumn(b, bucket).withColumn("_value", value)
    within = Window.partitionBy(key, b).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sums = with_b.groupBy(key, b).agg(F.sum("_value").alias("_sum")).select(key, b, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    local = with_b.withColumn("_within", F.sum("_value").over(within))
    return local.join(sums, [key, b]).withColumn(out, F.col("_within") + F.col("_before")).drop(b, "_value", "_within", "_before")
