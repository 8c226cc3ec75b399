"""Wiring of one data folder into the layers: bronze, silver state and gold.

Everything is lazy; each accessor returns a DataFrame plan and nothing is
computed until a job acts on it. Accessors are memoised so a job that uses a
layer twice shares one plan (and Spark reuses the exchange).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import cdc
from quizlake.plans import gold
from quizlake.schemas import SPEC_BY_SOURCE, SUBMISSIONS, STUDENTS, TEACHERS, TABLE_COLUMNS, TableSpec
from quizlake.session import run_dir
from quizlake.sources.sinks import write_table
from quizlake.sources.tables import read_messages, read_table

TOPIC_TABLES = ("submission_messages", "student_messages", "teacher_messages")


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, now: Column | None = None):
        # Days, truncations and timestamp text are defined in UTC whatever
        # session the job runs in.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self.now = now if now is not None else F.current_timestamp()

    # ---- inputs
    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns or TABLE_COLUMNS.get(name))

    def messages(self, source_table: str) -> DataFrame:
        return read_messages(self.spark, self.data_dir, source_table)

    # ---- bronze and silver
    def bronze(self, spec: TableSpec) -> DataFrame:
        return cdc.bronze_ingest(self.messages(spec.source_table), self.now)

    def all_bronze(self) -> DataFrame:
        out = None
        for t in TOPIC_TABLES:
            b = self.bronze(SPEC_BY_SOURCE[t])
            out = b if out is None else out.unionByName(b)
        return out

    def decoded(self, spec: TableSpec, with_extra: bool = False) -> DataFrame:
        return cdc.decode(self.bronze(spec), spec, with_extra)

    def latest(self, spec: TableSpec, with_extra: bool = False) -> DataFrame:
        return cdc.reduce_latest(cdc.valid_changes(self.decoded(spec, with_extra)), spec, with_extra)

    def state(self, spec: TableSpec, soft_delete: bool = False, with_extra: bool = False) -> DataFrame:
        return cdc.state_view(self.latest(spec, with_extra), spec, self.now, soft_delete, with_extra)

    def use_silver(self, states: dict[str, DataFrame]) -> None:
        """Read current state from already written tables (keyed by table spec
        name) instead of deriving it from the change logs."""
        self._silver = dict(states)

    def store_submissions(self) -> None:
        """Write the attempts' current state once, for a job that reads it several
        times; the change log is then parsed once."""
        path = run_dir(self.spark, "submission_state")
        write_table(self.state(SUBMISSIONS), path)
        self.use_silver({SUBMISSIONS.name: self.spark.read.parquet(path)})

    def _current(self, spec: TableSpec) -> DataFrame:
        stored = getattr(self, "_silver", {}).get(spec.name)
        return stored if stored is not None else self.state(spec)

    @cached_property
    def submission_state(self) -> DataFrame:
        return self._current(SUBMISSIONS)

    @cached_property
    def student_state(self) -> DataFrame:
        return self._current(STUDENTS)

    @cached_property
    def teacher_state(self) -> DataFrame:
        return self._current(TEACHERS)

    # ---- gold
    @cached_property
    def dim_test(self) -> DataFrame:
        return gold.dim_test(self.table("tests"), self.now)

    @cached_property
    def dim_student(self) -> DataFrame:
        return gold.dim_student(self.student_state)

    @cached_property
    def dim_teacher(self) -> DataFrame:
        return gold.dim_teacher(self.teacher_state)

    @cached_property
    def dim_question(self) -> DataFrame:
        return gold.dim_question(self.table("questions"))

    @cached_property
    def dim_session_context(self) -> DataFrame:
        return gold.dim_session_context(self.table("test_sessions"))

    @cached_property
    def dim_status(self) -> DataFrame:
        return gold.dim_status(self.table("attempt_status"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.table("answer_details", ["submitted_at"]),
                             self.table("test_sessions", ["start_time"]),
                             self.table("tests", ["deadline"]))

    @cached_property
    def fact_attempt(self) -> DataFrame:
        return gold.fact_student_test_attempt(
            self.submission_state,
            self.table("test_sessions", ["id", "student_id", "test_id", "start_time"]), self.now)

    @cached_property
    def fact_answer(self) -> DataFrame:
        return self.fact_answer_for(self.table("answer_details"))

    def fact_answer_for(self, answers: DataFrame) -> DataFrame:
        return gold.fact_question_answer(answers, self.table("questions", ["id", "correct_answer"]),
                                         self.submission_state.select("id", "student_id"))

    @cached_property
    def fact_session(self) -> DataFrame:
        return gold.fact_session(self.table("test_sessions"))
