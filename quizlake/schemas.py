"""Declared schemas. Nothing in this package infers a schema from data.

The change messages follow the Debezium JSON envelope: ``before`` and ``after``
row images, ``op`` (c create, u update, d delete, r snapshot read) and the change
time ``ts_ms`` in epoch milliseconds. A :class:`TableSpec` describes one captured
source table: its row image, key and the columns tracked for history.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw message as a Kafka source (or an export of one) delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Bronze row: the message with key and value as text, plus the landing time.
BRONZE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

# Change operations; ``r`` (snapshot read) is applied like an upsert.
UPSERT_OPS = ("c", "r", "u")
DELETE_OP = "d"
VALID_OPS = UPSERT_OPS + (DELETE_OP,)

# Quarantine reasons, in the order they are tested.
REASON_UNPARSEABLE = "unparseable"
REASON_BAD_OP = "bad_op"
REASON_MISSING_TS = "missing_ts"
REASON_MISSING_KEY = "missing_key"


@dataclass(frozen=True)
class TableSpec:
    """One captured source table.

    ``fields`` are the typed row-image columns (``id`` first) as (name, type);
    timestamps arrive as ISO-8601 text and are converted after parsing.
    ``extra_fields`` are image columns that only newer rows carry; they are
    parsed but kept out of the declared state unless asked for.
    """

    name: str
    source_table: str
    fields: tuple[tuple[str, T.DataType], ...]
    key: str = "id"
    tracked: tuple[str, ...] = ()
    history_key: str = "id"
    extra_fields: tuple[tuple[str, T.DataType], ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def extra_columns(self) -> list[str]:
        return [n for n, _ in self.extra_fields]

    def image_schema(self, with_extra: bool = True) -> T.StructType:
        """JSON schema of a row image; timestamps are read as text."""
        cols = list(self.fields) + (list(self.extra_fields) if with_extra else [])
        return T.StructType([
            T.StructField(n, T.StringType() if isinstance(t, T.TimestampType) else t)
            for n, t in cols
        ])

    def envelope_schema(self, with_extra: bool = True) -> T.StructType:
        img = self.image_schema(with_extra)
        return T.StructType([
            T.StructField("before", img),
            T.StructField("after", img),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ])

    def typed(self, with_extra: bool = False) -> list[tuple[str, T.DataType]]:
        return list(self.fields) + (list(self.extra_fields) if with_extra else [])


_TS = T.TimestampType()
_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()

SUBMISSIONS = TableSpec(
    name="student_test_submission",
    source_table="submission_messages",
    fields=(
        ("id", _L), ("student_id", _L), ("test_id", _L), ("status_id", _L),
        ("start_time", _TS), ("submission_time", _TS), ("is_completed", _B),
        ("is_submitted", _B), ("total_score", _L), ("created_at", _TS), ("updated_at", _TS),
    ),
    extra_fields=(("client_version", _S),),
)

STUDENTS = TableSpec(
    name="students",
    source_table="student_messages",
    fields=(
        ("id", _L), ("student_name", _S), ("email", _S), ("enrollment_date", _TS),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    tracked=("student_name", "email", "enrollment_date"),
    history_key="student_id",
)

TEACHERS = TableSpec(
    name="teachers",
    source_table="teacher_messages",
    fields=(
        ("id", _L), ("teacher_name", _S), ("email", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    tracked=("teacher_name", "email"),
    history_key="teacher_id",
)

SPECS = {s.name: s for s in (SUBMISSIONS, STUDENTS, TEACHERS)}
SPEC_BY_SOURCE = {s.source_table: s for s in (SUBMISSIONS, STUDENTS, TEACHERS)}

# Exported (non-captured) tables, read as they are stored.
TABLE_COLUMNS = {
    "attempt_status": ["id", "status_name", "updated_at"],
    "tests": ["id", "test_name", "description", "total_questions", "deadline", "teacher_id",
              "created_at", "updated_at"],
    "questions": ["id", "test_id", "question_text", "options", "correct_answer", "points",
                  "question_category", "difficulty_level"],
    "test_sessions": ["id", "student_id", "test_id", "start_time", "end_time", "ttl_minutes",
                      "last_active_page", "is_active"],
    "answer_details": ["id", "submission_id", "test_id", "question_id", "session_id",
                       "selected_option", "opened_at", "submitted_at"],
}

ANSWER_DETAILS_SCHEMA = T.StructType([
    T.StructField("id", _L), T.StructField("submission_id", _L), T.StructField("test_id", _L),
    T.StructField("question_id", _L), T.StructField("session_id", _L),
    T.StructField("selected_option", _S), T.StructField("opened_at", _TS),
    T.StructField("submitted_at", _TS),
])

TEST_SESSIONS_SCHEMA = T.StructType([
    T.StructField("id", _L), T.StructField("student_id", _L), T.StructField("test_id", _L),
    T.StructField("start_time", _TS), T.StructField("end_time", _TS),
    T.StructField("ttl_minutes", T.IntegerType()), T.StructField("last_active_page", T.IntegerType()),
    T.StructField("is_active", _B),
])
