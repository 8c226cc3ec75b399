"""Layout jobs over the answer fact and the answer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import layout
from quizlake.plans.warehouse import Warehouse
from quizlake.session import run_dir


def run_layout_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = Warehouse(spark, data_dir).fact_answer.withColumn(
        "answer_date", F.to_date("question_submission_timestamp"))
    path = f"{run_dir(spark, 'layout_partitioned')}/fact_question_answer"
    layout.write_partitioned(fact, path, "answer_date")
    return spark.read.parquet(path)


def run_layout_zorder_write(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    path = f"{run_dir(spark, 'layout_zorder')}/fact_question_answer"
    # The fact's test and question ids are the answer table's, so their
    # quantiles come from a two-column scan of it.
    layout.write_z_ordered(w.fact_answer, path, "test_id", "question_id", "answer_id",
                           stats=w.table("answer_details", ["test_id", "question_id"]))
    return spark.read.parquet(path)


def run_layout_compact(spark: SparkSession, data_dir: str, n_files: int = 4) -> DataFrame:
    source = Warehouse(spark, data_dir).table("answer_details")
    path = f"{run_dir(spark, 'layout_compact')}/answer_details"
    layout.compact(spark, source, path, n_files, "id")
    return spark.read.parquet(path)
