"""Batch sinks: append, whole-table replace, and catalog publication."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; existing files are never touched."""
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table to a new location of its own; an existing path is an
    error, never overwritten."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  ddl: str | None = None) -> str:
    """Replace a catalog table so that readers never see a half-written table.

    The rows go to a new version folder below ``root/name``; only after the write
    has committed does the catalog entry switch its location there, a single
    metadata change. ``ddl`` (with ``{name}`` and ``{location}``) declares the
    table with types, NOT NULL keys and comments on the first publication.
    """
    loc = f"{root}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(loc)
    if not spark.catalog.tableExists(name):
        if ddl:
            spark.sql(ddl.format(name=name, location=loc))
        else:
            spark.catalog.createTable(name, path=loc, source="parquet")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{loc}'")
    spark.catalog.refreshTable(name)
    return loc
