"""Declared schemas and readers for the input tables.

Reading with a declared schema skips inference and fails fast when a file does
not match. Readers take the folder holding ``<name>.parquet``; nothing here
names a particular data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "sentence_lines": "line_id BIGINT, ordinal BIGINT, emitted_at TIMESTAMP_NTZ, sentence STRING",
    "topic_messages": ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                       "timestamp TIMESTAMP_NTZ, timestampType INT"),
    "topic_offsets": ("consumer STRING, topic STRING, partition INT, next_offset BIGINT, "
                      "saved_at TIMESTAMP_NTZ"),
    "count_updates": "update_id BIGINT, task INT, word STRING, count BIGINT, emitted_at TIMESTAMP_NTZ",
    "batch_deliveries": ("batch_id BIGINT, attempt INT, word STRING, n BIGINT, "
                         "delivered_at TIMESTAMP_NTZ"),
    "lookup_requests": "request_id BIGINT, function STRING, args STRING, asked_at TIMESTAMP_NTZ",
    "user_records": ("record_id BIGINT, batch_id BIGINT, user_id STRING, name STRING, "
                     "sex_id STRING, tel STRING"),
    "code_records": "batch_id BIGINT, sex_id STRING, sex STRING",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Streaming read of a table: the Parquet files that a feed appends to the folder ``path``.

    A micro-batch takes all files that are new.
    """
    return spark.readStream.schema(schema_of(name)).parquet(path)
