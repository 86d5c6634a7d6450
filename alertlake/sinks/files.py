"""File sinks for the raw record store and the poll log."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from alertlake.session import path_exists, rename

#: What opening a file costs, in bytes that could be read meanwhile, and the size of a task.
OPEN_BYTES, TASK_BYTES = 1 << 20, 1 << 28
DOCUMENTS_AT_ONCE = 200
HOUR_PARTITIONS = ["alert_year", "alert_month", "alert_day", "alert_hour"]


def write_partitioned_json(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Append rows as JSON under ``name=value`` directories, nulls kept.

    Rows are clustered by the partition columns first so each directory gets
    few, large files. The rebalance hint (not a plain repartition) lets AQE
    split a hot partition, such as one busy hour, across several tasks.
    """
    (
        df.hint("rebalance", *partitions)
        .write.mode("append")
        .partitionBy(*partitions)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_parquet_append(df: DataFrame, path: str) -> None:
    """Unpartitioned Parquet append: every run adds its rows."""
    df.write.mode("append").parquet(path)


def write_run(df: DataFrame, path: str, run: str) -> None:
    """Rows of one run as the folder ``run=<run>`` under ``path``, which appears whole or
    not at all. A run that is there stays as it is, so running it again adds nothing."""
    spark, target = df.sparkSession, f"{path}/run={run}"
    if not path_exists(spark, target):
        staged = f"{path}/_{run}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(staged)
        rename(spark, staged, target)


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and the path there."""
    storage, base = fs.FileSystem.from_uri(root) if ":" in root else (fs.LocalFileSystem(), root)
    return storage, base.rstrip("/")


class _DocumentWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, iterator):
        storage, base = _storage(self.root)
        for row in iterator:
            target = f"{base}/{row['object_key']}"
            storage.create_dir(os.path.dirname(target), recursive=True)
            with storage.open_output_stream(target + ".part") as out:
                out.write(row["body"].encode())
            storage.move(target + ".part", target)
        return WriterCommitMessage()


class DocumentSource(DataSource):
    """Writes each ``(object_key, body)`` row as one file at ``root/object_key``.

    Writes happen on the executors, one file per record; a retried task
    rewrites the same files with the same content, so retries are harmless.
    """

    @classmethod
    def name(cls):
        return "alert_documents"

    def schema(self):
        return "object_key string, body string"

    def writer(self, schema, overwrite):
        return _DocumentWriter(self.options["path"])


def write_documents(spark: SparkSession, df: DataFrame, root: str) -> None:
    spark.dataSource.register(DocumentSource)
    df.select("object_key", "body").write.format("alert_documents").mode("append").option("path", root).save()


def list_documents(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """``object_key`` and ``size`` of the JSON documents under ``root/prefix``, whose
    contents stay unread. Spark lists the folders in parallel."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    key = F.regexp_extract("path", rf"/({prefix}/.*)$", 1)
    return files.select(key.alias("object_key"), F.col("length").alias("size")).where("object_key != ''")


def read_documents(documents: DataFrame, root: str) -> DataFrame:
    """``object_key`` and ``body`` of the documents that ``list_documents`` names.

    Opening a small file takes longer than reading it, so each counts as
    ``OPEN_BYTES`` more than it holds, and documents are dealt by a hash of their key
    to tasks of about ``TASK_BYTES``."""
    cost = documents.agg(F.sum(F.col("size") + OPEN_BYTES)).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _storage(root)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                keys = batch.column("object_key").slice(at, DOCUMENTS_AT_ONCE)
                bodies = []
                for key in keys.to_pylist():
                    with storage.open_input_stream(f"{base}/{key}") as document:
                        bodies.append(document.read().decode())
                yield pa.RecordBatch.from_arrays([keys, pa.array(bodies, pa.string())], ["object_key", "body"])

    dealt = documents.select("object_key").repartition(cost // TASK_BYTES + 1, "object_key")
    return dealt.mapInArrow(read, "object_key string, body string")


def record_body(columns: list[str], pretty: bool) -> F.Column:
    """A record as JSON text with nulls kept; indented by two when pretty."""
    opts = {"ignoreNullFields": "false"}
    if pretty:
        opts["pretty"] = "true"
    return F.to_json(F.struct(*[F.col(c) for c in columns]), opts)
