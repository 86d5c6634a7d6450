"""Catalog table writes: namespace, partitioned create, and append.

The target's format is the caller's choice; Parquet catalog tables support
create-as-select and append, which is all the incremental load needs: the
insert-only merge is expressed as an anti join followed by one append, so
each run is one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def create_partitioned(df: DataFrame, table: str, partition: str, fmt: str = "parquet") -> None:
    """A new table from ``df``. Rows are gathered by partition before the write, so
    that no task makes a file for every partition; a hot one is split."""
    df.hint("rebalance", partition).write.format(fmt).partitionBy(partition).saveAsTable(table)


def append(df: DataFrame, table: str, partition: str, fmt: str = "parquet") -> None:
    """Add rows to a table, gathered by partition like those of a new one."""
    df.hint("rebalance", partition).write.format(fmt).mode("append").partitionBy(partition).saveAsTable(table)
