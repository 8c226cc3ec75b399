"""Hand-computed change-ordering, validation and NULL cases for the state jobs."""

from pyspark.sql import functions as F

from quizlake.operators import cdc
from quizlake.schemas import STUDENTS, SUBMISSIONS
from tests.cases import c, d, envelope, messages, r_, u


def state(spark, rows, soft=False):
    bronze = cdc.bronze_ingest(messages(spark, rows))
    out = cdc.current_state(bronze, STUDENTS, soft_delete=soft)
    return {r.id: r for r in out.collect()}


def test_first_batch_keeps_updates(spark):
    s = state(spark, [(1, c(1, "a", 1000)), (2, u(1, "a", "b", 2000))])
    assert s[1].student_name == "b"


def test_snapshot_read_is_an_upsert(spark):
    assert state(spark, [(1, r_(1, "a", 1000))])[1].student_name == "a"


def test_delete_then_recreate_in_one_batch(spark):
    s = state(spark, [(1, c(1, "a", 1000)), (2, d(1, "a", 2000)), (3, c(1, "b", 3000))])
    assert s[1].student_name == "b"


def test_deletes_without_after_image(spark):
    s = state(spark, [(1, c(1, "a", 1000)), (2, c(2, "a", 1000)), (3, d(1, "a", 2000)), (4, d(2, "a", 2000))])
    assert s == {}


def test_equal_change_time_ordered_by_offset(spark):
    s = state(spark, [(1, c(1, "a", 1000)), (2, u(1, "a", "b", 2000)), (3, d(1, "b", 2000))])
    assert 1 not in s


def test_replayed_older_message_changes_nothing(spark):
    # Offset 4 replays the create (older ts_ms) after the delete at offset 3.
    rows = [(1, c(1, "a", 1000)), (2, u(1, "a", "b", 2000)), (3, d(1, "b", 3000)), (4, c(1, "a", 1000))]
    assert state(spark, rows) == {}
    soft = state(spark, rows, soft=True)
    assert soft[1].is_deleted and soft[1].student_name == "b"


def test_same_batch_twice_changes_nothing(spark):
    rows = [(1, c(1, "a", 1000)), (2, u(1, "a", "b", 2000))]
    once = state(spark, rows)
    twice = state(spark, rows + rows)
    assert {k: v.student_name for k, v in once.items()} == {k: v.student_name for k, v in twice.items()}


def test_split_into_batches_gives_same_state(spark):
    rows = [(1, c(1, "a", 1000)), (2, u(1, "a", "b", 2000)), (3, c(2, "x", 1500)), (4, d(2, "x", 2500)),
            (5, u(1, "b", "c", 1800))]
    full = state(spark, rows)
    # Reduce each half separately, then reduce the union of the reductions.
    b1 = cdc.valid_changes(cdc.decode(cdc.bronze_ingest(messages(spark, rows[:2])), STUDENTS))
    b2 = cdc.valid_changes(cdc.decode(cdc.bronze_ingest(messages(spark, rows[2:])), STUDENTS))
    r = cdc.reduce_latest(cdc.reduce_latest(b1, STUDENTS).unionByName(cdc.reduce_latest(b2, STUDENTS)),
                          STUDENTS)
    split = {x.id: x for x in cdc.state_view(r, STUDENTS).collect()}
    assert {k: v.student_name for k, v in full.items()} == {k: v.student_name for k, v in split.items()}


def test_quarantine_reasons(spark):
    # Deliberately broken message texts, made up for this test.
    rows = [
        (1, "{oops"), (2, ""), (3, "null"), (4, "ping"), (5, "{}"),
        (6, envelope("x", 1000, after={"id": 1})),
        (7, '{"op": "c", "ts_ms": "soon", "after": {"id": 1}}'),
        (8, envelope("c", 1000, after=None)),
        (9, envelope("d", 1000, after={"id": 1})),
        (10, envelope("c", 1000, after={"id": "1"})),
        (11, None),
        (12, '{"schema": {}, "payload": ' + envelope("c", 1000, after={"id": 1}) + "}"),
        (13, envelope("c", 1000, after={"id": 1, "student_name": 5, "enrollment_date": 12345})),
    ]
    dec = cdc.decode(cdc.bronze_ingest(messages(spark, rows)), STUDENTS)
    got = {r.offset: r.reason for r in cdc.quarantine(dec).collect()}
    assert got == {1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "bad_op",
                   6: "bad_op", 7: "missing_ts", 8: "missing_key", 9: "missing_key", 10: "missing_key",
                   12: "bad_op"}
    valid = cdc.valid_changes(dec).collect()
    assert [v.offset for v in valid] == [13]
    # A number where text or a timestamp belongs: the timestamp is null, the row stays.
    assert valid[0].enrollment_date is None
    # Every message is a valid change, a quarantined row or a tombstone.
    assert dec.where(F.col("value").isNull()).count() == 1


def test_wrong_type_field_is_null_and_row_kept(spark):
    img = {"id": 9, "student_id": 1, "test_id": 2, "status_id": 1, "start_time": "2026-03-04T10:15:30Z",
           "submission_time": None, "is_completed": None, "is_submitted": True, "total_score": "n/a",
           "created_at": "2026-03-04T10:15:30Z", "updated_at": "2026-03-04T10:15:30Z"}
    rows = [(1, envelope("c", 1000, after=img))]
    out = cdc.current_state(cdc.bronze_ingest(messages(spark, rows, topic="t")), SUBMISSIONS).collect()
    assert len(out) == 1 and out[0].total_score is None and out[0].is_completed is None
    assert out[0].start_time.isoformat() == "2026-03-04T10:15:30"


def test_only_a_single_json_object_is_a_message(spark):
    # Deliberately corrupted texts, made up for this test.
    good = c(1, "a", 1000)
    rows = [(1, f"{good} x"), (2, good + good), (3, f"{good},{good}"), (4, f"{good}}}"), (5, f"{good}]"),
            (6, good.replace('"', "'")), (7, f"[{good}]"), (8, f" {good}\n"), (9, c(1, "a", 1_770_000_000_000_000_000))]
    dec = cdc.decode(cdc.bronze_ingest(messages(spark, rows)), STUDENTS)
    got = {r.offset: r.reason for r in cdc.quarantine(dec).collect()}
    assert got == {**{i: "unparseable" for i in range(1, 8)}, 9: "missing_ts"}


def test_text_of_another_json_type_is_null(spark):
    names = [5, True, {"a": 1}, [1], "5", "true", "{", None]  # made up for this test
    rows = [(i, c(i, name, 1000)) for i, name in enumerate(names)] + [(99, d(99, 7, 1000))]
    dec = cdc.decode(cdc.bronze_ingest(messages(spark, rows)), STUDENTS)
    got = {r.id: r.student_name for r in cdc.valid_changes(dec).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: "5", 5: "true", 6: "{", 7: None, 99: None}
