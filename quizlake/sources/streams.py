"""Streaming sources. Schemas are declared, never inferred."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quizlake.schemas import MESSAGE_SCHEMA
from quizlake.sources.tables import is_directory


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream: every new file in the folder brings new rows.
    ``path`` may also name a single file, which is then the folder's only
    matching file."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return r.parquet(path)
    folder, name = posixpath.split(path)
    return r.option("pathGlobFilter", name).parquet(folder)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """The same message columns read from a Kafka topic (needs the Kafka
    connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load()
            .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"))
