"""Silver refreshes run by run, recovery of rejected messages, and attempts with
the people's versions. All messages here are made up for the tests."""

import datetime as dt
import json

import pytest

from quizlake.plans import gold, history, refresh
from quizlake.plans.warehouse import Warehouse
from tests.cases import  d, messages
from tests.helpers import spark_rows


def land(spark, folder, rows):
    messages(spark, rows).write.parquet(f"{folder}/student_messages.parquet")
    return str(folder)


def counts(report):
    r = report.first()
    return r.messages_landed, r.rows_inserted, r.rows_updated, r.rows_deleted, r.row_count, r.quarantined


def test_attempts_show_people_as_they_were(spark):
    at = [dt.datetime(2026, 3, day) for day in range(1, 6)]
    attempts = spark.createDataFrame([(1, 7, 1, at[0]), (2, 7, 1, at[1]), (3, 7, 2, at[2]), (4, 8, 1, at[3]), (5, None, None, None)],
                                     "submission_id long, student_id long, test_id long, test_start_timestamp timestamp")
    tests = spark.createDataFrame([(1, 70), (2, None)], "id long, teacher_id long")
    columns = "surrogate_id string, {0}_id long, {0}_name string, email string, start_date timestamp, end_date timestamp"
    students = spark.createDataFrame([("s1", 7, "old", "o", at[1], at[2]), ("s2", 7, "new", "n", at[2], None)], columns.format("student"))
    teachers = spark.createDataFrame([("t1", 70, "T", "t", at[0], at[3])], columns.format("teacher"))
    got = gold.fact_attempt_versioned(attempts, tests, students, teachers)
    assert sorted((r.submission_id, r.student_name, r.teacher_id, r.teacher_name) for r in got.collect()) == [
        (1, None, 70, "T"), (2, "old", 70, "T"), (3, "new", None, None), (4, None, 70, None), (5, None, None, None)]


def test_versioned_attempts_are_published_whole(spark, sf001):
    got = refresh.run_fact_attempt_versioned(spark, sf001)
    attempts = Warehouse(spark, sf001).fact_attempt
    assert spark_rows(got.select("submission_id", "student_id", "test_id")) == spark_rows(attempts.select("submission_id", "student_id", "test_id"))
    assert got.where("student_surrogate_id is not null and teacher_surrogate_id is not null").count() > 0
