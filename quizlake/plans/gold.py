"""Gold star schema: dimensions and facts built from silver state and exports.

All builders are lazy DataFrame functions; :mod:`quizlake.plans.refresh` writes
them. Joins are equi-joins left to the planner: dimension sides are small and
become broadcasts by their measured size under adaptive execution, fact-to-fact
joins stay shuffled sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.functions import epoch_diff
from quizlake.operators.asof import as_of


def _stamp(now: Column | None) -> Column:
    return (now if now is not None else F.current_timestamp()).cast("timestamp")


def dim_test(tests: DataFrame, now: Column | None = None) -> DataFrame:
    return tests.select(
        F.col("id").alias("test_id"), "test_name", "description", "total_questions", "deadline",
        "teacher_id", F.col("created_at").alias("test_created_at"),
        F.col("updated_at").alias("test_updated_at"), _stamp(now).alias("silver_processed_at"))


DIM_TEST_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  test_id BIGINT NOT NULL COMMENT 'Test id (source key)',
  test_name STRING COMMENT 'Name as stored, not trimmed',
  description STRING COMMENT 'Free text; null or empty allowed',
  total_questions INT COMMENT 'Declared number of questions',
  deadline TIMESTAMP COMMENT 'Submission deadline, UTC; null for open practice tests',
  teacher_id BIGINT COMMENT 'Owning teacher',
  test_created_at TIMESTAMP COMMENT 'Source created_at',
  test_updated_at TIMESTAMP COMMENT 'Source updated_at',
  silver_processed_at TIMESTAMP COMMENT 'Load time of this reload'
) USING parquet LOCATION '{location}'
"""


def dim_student(student_state: DataFrame) -> DataFrame:
    return student_state.select(F.col("id").alias("student_id"), "student_name", "email",
                                "enrollment_date")


def dim_teacher(teacher_state: DataFrame) -> DataFrame:
    return teacher_state.select(F.col("id").alias("teacher_id"), "teacher_name", "email")


def dim_question(questions: DataFrame) -> DataFrame:
    return questions.select(F.col("id").alias("question_id"), "test_id", "question_text", "options",
                            "correct_answer", "points", "question_category", "difficulty_level")


def dim_session_context(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        F.col("id").alias("session_id"), "student_id", "test_id",
        F.col("start_time").alias("session_start_time"), F.col("end_time").alias("session_end_time"),
        F.col("ttl_minutes").alias("session_ttl_minutes"), "last_active_page", "is_active")


def dim_status(attempt_status: DataFrame) -> DataFrame:
    """Latest exported name per id; on equal times the greatest name, null lowest."""
    return (attempt_status.groupBy(F.col("id").alias("status_id"))
            .agg(F.max(F.struct("updated_at", "status_name")).alias("_m"))
            .select("status_id", F.col("_m.status_name").alias("status_name")))


def dim_date(answers: DataFrame, sessions: DataFrame, tests: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last answer, session start or deadline."""
    days = (answers.select(F.to_date("submitted_at").alias("d"))
            .unionByName(sessions.select(F.to_date("start_time").alias("d")))
            .unionByName(tests.select(F.to_date("deadline").alias("d"))))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    d = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return d.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
        .cast("int").alias("date_id"),
        "full_date", F.dayofweek("full_date").alias("day_of_week"),
        F.month("full_date").alias("month"), F.year("full_date").alias("year"))


def opening_sessions(sessions: DataFrame) -> DataFrame:
    """Lowest session id per (student, test, start time). Reducing before the
    join keeps one match per attempt, also for a double login at one instant."""
    return (sessions.groupBy("student_id", "test_id", "start_time")
            .agg(F.min("id").alias("session_id")))


def fact_student_test_attempt(submission_state: DataFrame, sessions: DataFrame,
                              now: Column | None = None) -> DataFrame:
    s = submission_state.alias("a")
    o = opening_sessions(sessions).alias("o")
    j = s.join(o, (F.col("a.student_id") == F.col("o.student_id"))
               & (F.col("a.test_id") == F.col("o.test_id"))
               & (F.col("a.start_time") == F.col("o.start_time")), "left")
    dur = epoch_diff("a.submission_time", "a.start_time")
    return j.select(
        F.col("a.id").alias("submission_id"), F.col("a.student_id").alias("student_id"),
        F.col("a.test_id").alias("test_id"), F.col("o.session_id").alias("session_id"),
        F.col("a.status_id").alias("status_id"),
        F.col("a.start_time").alias("test_start_timestamp"),
        F.col("a.submission_time").alias("test_submission_timestamp"),
        F.col("a.is_completed").alias("is_test_completed"),
        F.col("a.is_submitted").alias("is_test_submitted"),
        F.col("a.total_score").alias("total_score"),
        dur.alias("test_duration_seconds"),
        (dur / F.lit(60.0)).alias("test_duration_minutes"),
        _stamp(now).alias("data_processed_at"))


def fact_attempt_versioned(attempts: DataFrame, tests: DataFrame, students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Attempts with the student and the teacher as they were at the start.

    ``students`` and ``teachers`` are type 2 histories. Their versions never
    overlap, so only the last one that began by then can have been valid.
    """
    found = (attempts.select("submission_id", "student_id", "test_id", "test_start_timestamp")
             .join(tests.select(F.col("id").alias("test_id"), "teacher_id"), "test_id", "left"))
    for who, history in (("student", students), ("teacher", teachers)):
        versions = history.select(f"{who}_id", "surrogate_id", F.col(f"{who}_name").alias("name"), "email",
                                  F.col("start_date").alias("valid_from"), "end_date")
        merged = as_of(found, versions, f"{who}_id", "test_start_timestamp", "valid_from")
        valid = F.col("version.end_date").isNull() | (F.col("test_start_timestamp") < F.col("version.end_date"))
        found = merged.select(*found.columns, *(F.when(valid, F.col(f"version.{c}")).alias(f"{who}_{c}")
                                                for c in ("surrogate_id", "name", "email", "valid_from")))
    return found.select("submission_id", "student_id", "test_id", "teacher_id", "test_start_timestamp",
                        *(f"{who}_{c}" for who in ("student", "teacher") for c in ("surrogate_id", "name", "email", "valid_from")))


def normalized_option(col: Column) -> Column:
    """A selected option letter with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def graded_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer fact columns except ``student_id`` and ``is_revisited``: row-wise work
    and one lookup of the question's key, so the same function serves a stream."""
    q = questions.select(F.col("id").alias("q_id"), "correct_answer")
    j = answers.alias("x").join(q, F.col("x.question_id") == F.col("q_id"), "left")
    correct = F.when(F.col("selected_option").isNull() | F.col("q_id").isNull()
                     | F.col("correct_answer").isNull(), F.lit(None).cast("boolean")) \
               .otherwise(normalized_option(F.col("selected_option")) == F.col("correct_answer"))
    return j.select(
        F.col("id").alias("answer_id"), "submission_id", "question_id", "test_id", "session_id", correct.alias("is_correct"),
        epoch_diff("submitted_at", "opened_at").alias("time_taken_for_question_seconds"),
        F.col("submitted_at").alias("question_submission_timestamp"))


ANSWER_FACT_COLUMNS = ["answer_id", "submission_id", "student_id", "question_id", "test_id", "session_id",
                       "is_correct", "is_revisited", "time_taken_for_question_seconds",
                       "question_submission_timestamp"]


def fact_question_answer(answers: DataFrame, questions: DataFrame,
                         submission_state: DataFrame) -> DataFrame:
    """One row per answer submission.

    ``is_revisited``: an earlier row, by ``(submitted_at, id)``, exists for the
    same attempt and question (a retried store call counts). ``is_correct`` is
    null when the option, the question or its key is missing.

    The earliest row of each (attempt, question) pair comes from an aggregate,
    which map tasks pre-reduce, and is joined back on the pair; a pair holding a
    huge group of retried copies then becomes a skewed join partition that
    adaptive execution splits, instead of one window group in one task.
    """
    first = (answers.groupBy("submission_id", "question_id")
             .agg(F.min(F.struct("submitted_at", "id")).alias("_first")))
    students = submission_state.select(F.col("id").alias("submission_id"), "student_id")
    base = graded_answers(answers, questions).join(students, "submission_id", "left")
    # Every pair has a first row; as a left join it costs nothing where the flag is not read.
    j = base.join(first, ["submission_id", "question_id"], "left")
    revisited = (F.col("_first.id") != F.col("answer_id"))
    return j.withColumn("is_revisited", revisited).select(*ANSWER_FACT_COLUMNS)


def fact_session(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        F.col("id").alias("session_id"), "student_id", "test_id",
        F.col("start_time").alias("session_start_time"), F.col("end_time").alias("session_end_time"),
        epoch_diff("end_time", "start_time").alias("session_duration_seconds"), "is_active")
