"""Gold publication: every dimension and fact rebuilt by full overwrite.

Each table is written to a fresh version folder and its catalog entry then
switched there (:func:`quizlake.sources.sinks.publish_table`), so a reader sees
either the previous or the new table, never a half-written one. Dimensions are
written before facts. Tables live below ``<shared dir>/quizlake/gold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.plans import gold
from quizlake.plans.warehouse import Warehouse
from quizlake.schemas import STUDENTS, SUBMISSIONS, TEACHERS
from quizlake.session import run_dir, shared_dir
from quizlake.sources.sinks import publish_table, write_table

GOLD_ORDER = ("dim_test", "dim_student", "dim_teacher", "dim_question", "dim_session_context",
              "dim_status", "dim_date", "fact_student_test_attempt", "fact_question_answer",
              "fact_session")


def gold_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/quizlake/gold"


_ACCESSOR = {
    "dim_test": "dim_test", "dim_student": "dim_student", "dim_teacher": "dim_teacher",
    "dim_question": "dim_question", "dim_session_context": "dim_session_context",
    "dim_status": "dim_status", "dim_date": "dim_date",
    "fact_student_test_attempt": "fact_attempt", "fact_question_answer": "fact_answer",
    "fact_session": "fact_session",
}


def gold_frame(w: Warehouse, name: str) -> DataFrame:
    """The plan of one gold table (only that one is built)."""
    return getattr(w, _ACCESSOR[name])


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish one gold table and return it as written."""
    ddl = gold.DIM_TEST_DDL if name == "dim_test" else None
    loc = publish_table(spark, df, f"gold_{name}", gold_root(spark), ddl)
    return spark.read.parquet(loc)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all gold tables, dimensions first, and report their row counts
    (read from the written files' metadata).

    The three current-state tables are written once to this run's folder and
    every gold table is built from those copies, so each change log is parsed
    once per refresh however many gold tables read it.
    """
    w = Warehouse(spark, data_dir)
    w.use_silver(materialize_silver(spark, w, run_dir(spark, "gold_refresh")))
    counts = []
    for name in GOLD_ORDER:
        written = publish(spark, name, gold_frame(w, name))
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def materialize_silver(spark: SparkSession, w: Warehouse, root: str) -> dict[str, DataFrame]:
    """Write the current-state tables below ``root`` and return them read back."""
    out = {}
    for spec in (SUBMISSIONS, STUDENTS, TEACHERS):
        path = f"{root}/silver/{spec.name}"
        write_table(w.state(spec), path)
        out[spec.name] = spark.read.parquet(path)
    return out


def _publisher(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return publish(spark, name, gold_frame(Warehouse(spark, data_dir), name))
    run.__name__ = f"run_{name}"
    run.__doc__ = f"Rebuild gold table {name} by full overwrite and return it as written."
    return run


run_dim_test = _publisher("dim_test")
run_dim_student = _publisher("dim_student")
run_dim_teacher = _publisher("dim_teacher")
run_dim_question = _publisher("dim_question")
run_dim_session_context = _publisher("dim_session_context")
run_dim_status = _publisher("dim_status")
run_dim_date = _publisher("dim_date")
run_fact_student_test_attempt = _publisher("fact_student_test_attempt")
run_fact_question_answer = _publisher("fact_question_answer")
run_fact_session = _publisher("fact_session")


def run_fact_attempt_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    from quizlake.plans.history import dimension_history

    w = Warehouse(spark, data_dir)
    w.store_submissions()  # read for the days of attempts and for the attempts themselves
    return publish(spark, "fact_attempt_versioned", gold.fact_attempt_versioned(
        w.fact_attempt, w.table("tests", ["id", "teacher_id"]), dimension_history(w, STUDENTS), dimension_history(w, TEACHERS)))
