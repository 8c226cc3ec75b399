"""Streams over inputs split into several files equal the batch jobs."""

from dataclasses import replace

import pytest

from quizlake.operators import cdc
from quizlake.plans.warehouse import Warehouse
from quizlake.schemas import STUDENTS
from quizlake.sources.streams import message_stream
from quizlake.sources.tables import list_dirs, read_messages, read_table
from quizlake.streaming import jobs
from tests.cases import c, d, messages, u
from tests.helpers import spark_rows


def land(df, path, n):
    df.repartitionByRange(n, *df.columns[:1]).write.mode("overwrite").parquet(path)
    return path


@pytest.fixture(scope="module")
def data_dir(sf001):
    return sf001.rsplit("/", 1)[0] + "/odd"


def test_a_batch_writes_only_the_keys_it_touches(spark, tmp_path):
    src, checkpoint, touched = str(tmp_path / "landing"), str(tmp_path / "state"), []
    batches = [[(1, c(1, "a", 10)), (2, c(2, "b", 10)), (3, "no json")], [(4, u(1, "a", "A", 20))], [(5, u(2, "x", "old", 5)), (6, d(1, "A", 30))], [(7, c(1, "late", 25))]]
    for rows in batches:
        messages(spark, rows).coalesce(1).write.mode("append").parquet(src)
        bronze = cdc.bronze_ingest(message_stream(spark, src))
        jobs.p.start_state(bronze, STUDENTS, checkpoint, None,
                           lambda batch, _: touched.append(sorted(r.id or -r.rejected.offset for r in batch.collect()))).awaitTermination()
    assert touched == [[-3, 1, 2], [1], [1, 2], [1]]
    assert [(r.id, r.student_name) for r in jobs.p.current_state(spark, checkpoint, STUDENTS).collect()] == [(2, "b")]


def test_a_column_that_appears_between_two_runs(spark, data_dir, tmp_path):
    """The first run does not know the column; the second does, and goes on with the same store."""
    msgs = read_messages(spark, data_dir, "submission_messages").orderBy("timestamp")
    src, checkpoint = str(tmp_path / "landing"), str(tmp_path / "state")
    rows = msgs.collect()
    for part, spec in ((rows[:len(rows) // 3], replace(jobs.SUBMISSIONS, extra_fields=())), (rows[len(rows) // 3:], jobs.SUBMISSIONS)):
        spark.createDataFrame(part, msgs.schema).write.mode("append").parquet(src)
        jobs.state_stream(spark, src, spec, checkpoint).awaitTermination()
    got = jobs.p.current_state(spark, checkpoint, jobs.SUBMISSIONS, with_extra=True)
    want = Warehouse(spark, data_dir).state(jobs.SUBMISSIONS, with_extra=True)
    assert spark_rows(got, ["silver_processed_at"]) == spark_rows(want, ["silver_processed_at"])
    assert got.where("client_version is not null").count() > 0


def test_incremental_gold_in_micro_batches(spark, data_dir, tmp_path):
    w = Warehouse(spark, data_dir)
    msgs = read_messages(spark, data_dir, "submission_messages")
    src = land(msgs.orderBy("timestamp"), str(tmp_path / "landing"), 4)
    got = jobs.incremental_gold(spark, src, w.table("test_sessions", ["id", "student_id", "test_id", "start_time"]),
                                str(tmp_path / "root"), max_files_per_trigger=1)
    assert spark_rows(got, ["data_processed_at"]) == spark_rows(w.fact_attempt, ["data_processed_at"])


def test_incremental_answers_with_late_rows(spark, data_dir, tmp_path):
    w = Warehouse(spark, data_dir)
    ans = read_table(spark, data_dir, "answer_details")
    # Later files first: earlier answers arrive late and must re-flag revisits.
    src = land(ans.orderBy(ans.submitted_at.desc()), str(tmp_path / "landing"), 4)
    got = jobs.incremental_answers(spark, src, w.table("questions", ["id", "correct_answer"]),
                                   w.submission_state.select("id", "student_id"), str(tmp_path / "root"),
                                   max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(w.fact_answer)


def test_live_activity(spark, data_dir, tmp_path):
    sess = read_table(spark, data_dir, "test_sessions")
    src = land(sess, str(tmp_path / "landing"), 3)
    got = jobs.live_activity(spark, src, str(tmp_path / "root"), max_files_per_trigger=1)
    rows = sess.where("is_active").collect()
    want = {}
    for r in rows:
        s, n = want.setdefault(r.test_id, (set(), 0))
        s.add(r.student_id)
        want[r.test_id] = (s, n + 1)
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (k, len({x for x in v[0] if x is not None}), v[1]) for k, v in want.items())


def test_snapshots_give_the_same_results(spark, data_dir, tmp_path, monkeypatch):
    """With a snapshot every two batches, readers start from snapshots."""
    monkeypatch.setattr(jobs.p, "SNAPSHOT_EVERY", 2)
    sess = read_table(spark, data_dir, "test_sessions")
    live = jobs.live_activity(spark, land(sess, str(tmp_path / "sess"), 5), str(tmp_path / "live"),
                              max_files_per_trigger=1)
    assert any(n.startswith("snapshot=") for n in list_dirs(spark, str(tmp_path / "live/sessions")))
    one = jobs.live_activity(spark, land(sess, str(tmp_path / "sess1"), 1), str(tmp_path / "live1"))
    assert spark_rows(live) == spark_rows(one)

    w = Warehouse(spark, data_dir)
    ans = read_table(spark, data_dir, "answer_details")
    got = jobs.incremental_answers(spark, land(ans.orderBy(ans.submitted_at.desc()), str(tmp_path / "ans"), 5),
                                   w.table("questions", ["id", "correct_answer"]),
                                   w.submission_state.select("id", "student_id"), str(tmp_path / "ansroot"),
                                   max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(w.fact_answer)


def test_newer_session_rows_win_within_a_batch(spark, tmp_path):
    schema = "id long, student_id long, test_id long, start_time timestamp, end_time timestamp, ttl_minutes int, last_active_page int, is_active boolean"
    src = str(tmp_path / "landing")
    for active in (True, False, True):
        rows = [(i, i, 1, None, None, 30, 1, not active if i % 2 else active) for i in range(20)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    got = jobs.live_activity(spark, src, str(tmp_path / "root"))
    assert [tuple(r) for r in got.collect()] == [(1, 10, 10)]


def test_students_of_answers_that_precede_their_attempt(spark, data_dir, tmp_path):
    answers = read_table(spark, data_dir, "answer_details").limit(5)
    src = land(answers, str(tmp_path / "landing"), 1)
    questions = read_table(spark, data_dir, "questions").select("id", "correct_answer")
    none = spark.createDataFrame([], "id long, student_id long")
    root = str(tmp_path / "root")
    assert {r.student_id for r in jobs.incremental_answers(spark, src, questions, none, root).collect()} == {None}
    attempts = answers.selectExpr("submission_id as id", "7L as student_id").distinct()
    assert {r.student_id for r in jobs.incremental_answers(spark, src, questions, attempts, root).collect()} == {7}
