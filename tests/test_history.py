"""Type 2 history against a brute-force walk, hand cases and invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quizlake.operators import cdc, scd2
from quizlake.plans import history
from quizlake.plans.warehouse import Warehouse
from quizlake.schemas import STUDENTS, TEACHERS
from tests.cases import c, d, messages, u
from tests.helpers import spark_rows


def brute_force(changes, spec):
    """Walk each key's changes one by one in Python (small inputs only)."""
    by_key = {}
    for ch in changes:
        by_key.setdefault(ch["id"], []).append(ch)
    out = []
    for key, chs in by_key.items():
        chs.sort(key=lambda x: (x["ts_ms"], x["offset"]))
        eff = [x for i, x in enumerate(chs) if i + 1 == len(chs) or chs[i + 1]["ts_ms"] != x["ts_ms"]]
        open_v = None
        for x in eff:
            vals = tuple(x[t] for t in spec.tracked)
            if x["op"] == "d":
                if open_v is not None:
                    open_v["end"] = x["change_ts"]
                    open_v = None
                continue
            if open_v is None or open_v["vals"] != vals:
                if open_v is not None:
                    open_v["end"] = x["change_ts"]
                open_v = {"key": key, "vals": vals, "start": x["change_ts"], "end": None}
                out.append(open_v)
    return sorted((v["key"], *v["vals"], v["start"], v["end"]) for v in out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("spec", [STUDENTS, TEACHERS], ids=["students", "teachers"])
def test_history_matches_brute_force(spark, sf001, scale, spec):
    data_dir = sf001.rsplit("/", 1)[0] + "/" + scale
    from quizlake.plans.warehouse import Warehouse

    w = Warehouse(spark, data_dir)
    changes = cdc.valid_changes(w.decoded(spec)).dropDuplicates(cdc.POSITION)
    got = scd2.history(changes, spec)
    want = brute_force([r.asDict() for r in changes.collect()], spec)
    have = sorted(tuple(r) for r in got.select(spec.history_key, *spec.tracked, "start_date", "end_date").collect())
    assert have == want
    # Invariants: one current version per key at most; versions of a key never overlap.
    assert got.groupBy(spec.history_key).agg(F.count_if("is_current").alias("n")).where("n > 1").count() == 0
    assert got.select("surrogate_id").distinct().count() == got.count()


def hist(spark, rows):
    ch = cdc.valid_changes(cdc.decode(cdc.bronze_ingest(messages(spark, rows)), STUDENTS))
    return sorted(history_rows(scd2.history(ch, STUDENTS)))


def history_rows(df):
    return [(r.student_id, r.student_name, r.start_date, r.end_date, r.is_current) for r in df.collect()]


def ts(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_update_closes_and_opens(spark):
    got = hist(spark, [(1, c(1, "a", 1000)), (2, u(1, "a", "b", 2000))])
    assert got == [(1, "a", ts(1000), ts(2000), False), (1, "b", ts(2000), None, True)]


def test_untracked_update_makes_no_version(spark):
    got = hist(spark, [(1, c(1, "a", 1000)), (2, u(1, "a", "a", 2000))])
    assert got == [(1, "a", ts(1000), None, True)]


def test_delete_and_recreate_leave_a_gap(spark):
    got = hist(spark, [(1, c(1, "a", 1000)), (2, d(1, "a", 2000)), (3, c(1, "a", 3000))])
    assert got == [(1, "a", ts(1000), ts(2000), False), (1, "a", ts(3000), None, True)]


def test_delete_of_unknown_key_makes_no_row(spark):
    assert hist(spark, [(1, d(7, "a", 1000))]) == []


def test_null_swap_is_a_change(spark):
    rows = [(1, c(1, "a", 1000, email=None)), (2, u(1, "a", "a", 2000, email="a"))]
    assert len(hist(spark, rows)) == 2


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_incremental_runs_equal_one_full_run(spark, sf001, scale):
    data_dir = sf001.rsplit("/", 1)[0] + "/" + scale
    full = history.dimension_history(Warehouse(spark, data_dir), STUDENTS)
    for runs in (2, 4):
        cuts = history.default_cuts(spark, data_dir, STUDENTS, runs)
        inc = history.run_scd2_incremental_students(spark, data_dir, cuts)
        assert spark_rows(inc, ["silver_processed_at"]) == spark_rows(full, ["silver_processed_at"])


def test_hot_key_split_across_partitions_and_batches(spark):
    """One key holds most of the log; small Arrow batches and eight range
    partitions make its walk cross batch and partition borders."""
    import random

    rnd = random.Random(7)
    rows, off = [], 0
    names = ["a", "b", "c"]
    for key, count in ((1, 1500), (2, 40), (3, 25)):
        ts = 1000
        alive = False
        for _ in range(count):
            off += 1
            ts += rnd.choice([0, 1, 5])  # some changes share a change time
            r = rnd.random()
            name = rnd.choice(names)
            if alive and r < 0.08:
                rows.append((off, d(key, name, ts)))
                alive = False
            elif r < 0.12:
                rows.append((off, d(key, name, ts)))  # delete with nothing open
            else:
                rows.append((off, (c if not alive else lambda i, n, t: u(i, n, n, t))(key, name, ts)))
                alive = True
    rows += rows[:30]  # exact repeats
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        ch = cdc.valid_changes(cdc.decode(cdc.bronze_ingest(messages(spark, rows)), STUDENTS))
        got = scd2.history(ch, STUDENTS)
        want = brute_force([r.asDict() for r in ch.collect()], STUDENTS)
        have = sorted(tuple(r) for r in got.select("student_id", *STUDENTS.tracked, "start_date", "end_date").collect())
        assert have == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_scheduled_runs_resume_from_the_stored_cut(spark, sf001, tmp_path):
    data_dir = sf001.rsplit("/", 1)[0] + "/odd"
    full = history.dimension_history(Warehouse(spark, data_dir), STUDENTS)
    cuts = history.default_cuts(spark, data_dir, STUDENTS, 3)
    root = str(tmp_path / "hist")
    history.history_run(spark, data_dir, STUDENTS, root, cuts[0])
    history.history_run(spark, data_dir, STUDENTS, root, cuts[1])
    last = history.history_run(spark, data_dir, STUDENTS, root)
    assert spark_rows(last, ["silver_processed_at"]) == spark_rows(full, ["silver_processed_at"])
    # A further run with nothing new changes nothing.
    again = history.history_run(spark, data_dir, STUDENTS, root)
    assert spark_rows(again, ["silver_processed_at"]) == spark_rows(full, ["silver_processed_at"])
    report = {r.table_name: r for r in history.hourly_history_refresh(spark, data_dir, str(tmp_path / "h2")).collect()}
    assert set(report) == {"teachers", "students"}


def test_late_messages_reach_the_history(spark, tmp_path):
    """Messages that land after a run with a broker time it has passed already; made-up students."""
    import json

    from quizlake.plans import history
    from quizlake.schemas import MESSAGE_SCHEMA, STUDENTS

    def message(student, partition, offset, minute):
        row = {"id": student, "student_name": f"S{student}", "email": "s@example.com", "enrollment_date": "2026-03-01T00:00:00Z",
               "created_at": "2026-03-01T00:00:00Z", "updated_at": "2026-03-01T00:00:00Z"}
        value = json.dumps({"before": None, "after": row, "source": {}, "op": "c", "ts_ms": 1_772_500_000_000 + minute, "transaction": None})
        at = dt.datetime(2026, 3, 3, 10, minute)
        return (b"{}", value.encode(), "quizsrv.public.students", partition, offset, at, 0)

    def land(messages, name):
        folder = str(tmp_path / name)
        spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{folder}/student_messages.parquet")
        return folder

    first = [message(1, 0, 0, 5), message(2, 0, 1, 9)]
    late = [message(3, 1, 0, 4), message(4, 0, 2, 9)]  # an earlier and an equal broker time
    root = str(tmp_path / "history")
    assert history.history_run(spark, land(first, "a"), STUDENTS, root, dt.datetime(2026, 1, 1)).count() == 0  # before any message
    assert history.history_run(spark, land(first, "b"), STUDENTS, root).count() == 2
    after = land(first + late, "c")
    assert history.history_run(spark, after, STUDENTS, root).count() == 4
    assert history.history_run(spark, after, STUDENTS, root).count() == 4


def test_history_holds_any_date(spark):
    from quizlake.operators import cdc, scd2
    from quizlake.schemas import STUDENTS
    from tests.cases import envelope, messages, student

    dates = ["0001-01-01T00:00:00Z", "9999-12-31T00:00:00Z", "9999-12-31T00:00:00Z", None]
    rows = [(i, envelope("u", 1000 * i, after=student(1, "a") | {"enrollment_date": day})) for i, day in enumerate(dates, 1)]
    changes = cdc.parse_changes(cdc.bronze_ingest(messages(spark, rows)), STUDENTS)
    got = scd2.history(changes, STUDENTS).selectExpr("string(enrollment_date)", "unix_millis(start_date)", "unix_millis(end_date)")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        ("0001-01-01 00:00:00", 1000, 2000), ("9999-12-31 00:00:00", 2000, 4000), (None, 4000, None)]
