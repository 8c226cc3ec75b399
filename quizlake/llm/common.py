"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.session import run_dir


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` bears in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def utf8(text: str | Column) -> Column:
    """The text's bytes; a null text counts as an empty one."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.cast("binary"), F.lit(b""))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder in the shared checkpoint folder, then reread.

    This cuts the lineage in a way that survives lost executors.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
