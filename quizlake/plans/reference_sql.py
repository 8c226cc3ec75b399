"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each ``sql/<name>.sql`` file holds one SELECT over the input tables or over the
named layers below; :func:`reference_sql` prefixes every statement with the
layers it uses as ``WITH`` clauses. The CDC layers are written out from the
table specs, with DuckDB's own JSON functions, so the check does not share the
Spark parsing code. Tests run these statements with DuckDB and compare them
with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import types as T

from quizlake.schemas import DELETE_OP, STUDENTS, SUBMISSIONS, TEACHERS, VALID_OPS, TableSpec

SQL_DIR = Path(__file__).with_name("sql")

ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def _field_sql(name: str, dtype: T.DataType) -> str:
    path = f"'$.{name}'"
    if isinstance(dtype, T.LongType):
        return (f"CASE WHEN json_type(img, {path}) IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract_string(img, {path}) AS BIGINT) END AS {name}")
    if isinstance(dtype, T.BooleanType):
        return (f"CASE WHEN json_type(img, {path}) = 'BOOLEAN' "
                f"THEN CAST(json_extract_string(img, {path}) AS BOOLEAN) END AS {name}")
    if isinstance(dtype, T.TimestampType):
        s = f"json_extract_string(img, {path})"
        return (f"CASE WHEN json_type(img, {path}) = 'VARCHAR' AND regexp_matches({s}, '{ISO_PREFIX}') "
                f"THEN TRY_CAST({s} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS {name}")
    return f"json_extract_string(img, {path}) AS {name}"


def _cdc_layers(prefix: str, spec: TableSpec) -> dict[str, tuple[str, tuple[str, ...]]]:
    ops = ", ".join(f"'{o}'" for o in VALID_OPS)
    fields = ",\n       ".join(_field_sql(n, t) for n, t in spec.typed())
    decoded = f"""
SELECT topic, "partition", "offset", kafka_timestamp, v AS value, op, ts_ms,
       make_timestamp(ts_ms * 1000) AS change_ts,
       CASE WHEN v IS NULL THEN NULL
            WHEN NOT is_obj THEN 'unparseable'
            WHEN NOT COALESCE(op IN ({ops}), FALSE) THEN 'bad_op'
            WHEN NOT ts_ok THEN 'missing_ts'
            WHEN NOT COALESCE(img_ok, FALSE) THEN 'missing_key' END AS reason,
       {fields}
FROM (
  SELECT *, CASE WHEN is_obj THEN json_type(img) = 'OBJECT'
                  AND json_type(img, '$.id') IN ('UBIGINT', 'BIGINT') END AS img_ok
  FROM (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(jv, '$.op') END AS op,
           CASE WHEN is_obj THEN COALESCE(json_type(jv, '$.ts_ms') IN ('UBIGINT', 'BIGINT'), FALSE) END AS ts_ok,
           CASE WHEN is_obj AND json_type(jv, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(jv, '$.ts_ms') AS BIGINT) END AS ts_ms,
           CASE WHEN is_obj THEN
             CASE WHEN json_extract_string(jv, '$.op') = '{DELETE_OP}' THEN json_extract(jv, '$.before')
                  ELSE json_extract(jv, '$.after') END END AS img
    FROM (
      -- json functions raise on malformed text, so they only ever see jv,
      -- which is the value when it is a JSON object and an empty object otherwise.
      SELECT *, CASE WHEN is_obj THEN v ELSE '{{}}' END AS jv
      FROM (
        SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS kafka_timestamp, v,
               COALESCE(v IS NOT NULL AND json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v ELSE 'null' END) = 'OBJECT', FALSE) AS is_obj
        FROM (SELECT *, decode(value) AS v FROM {spec.source_table})
      )
    )
  )
)"""
    changes = f"""
SELECT * EXCLUDE (value, reason, kafka_timestamp) FROM {prefix}_decoded
WHERE value IS NOT NULL AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1"""
    latest = f"""
SELECT * FROM {prefix}_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC) = 1"""
    state_cols = ", ".join(spec.columns)
    state = f"SELECT {state_cols} FROM {prefix}_latest WHERE op <> '{DELETE_OP}'"
    return {
        f"{prefix}_decoded": (decoded, ()),
        f"{prefix}_changes": (changes, (f"{prefix}_decoded",)),
        f"{prefix}_latest": (latest, (f"{prefix}_changes",)),
        f"{prefix}_state": (state, (f"{prefix}_latest",)),
    }


def _file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


@cache
def layers() -> dict[str, tuple[str, tuple[str, ...]]]:
    out: dict[str, tuple[str, tuple[str, ...]]] = {}
    out.update(_cdc_layers("submission", SUBMISSIONS))
    out.update(_cdc_layers("student", STUDENTS))
    out.update(_cdc_layers("teacher", TEACHERS))
    out["submission_state"] = (_file("submission_state"), ("submission_latest",))
    out["sessions_utc"] = (_file("sessions_utc"), ())
    out["answers_utc"] = (_file("answers_utc"), ())
    out["tests_utc"] = (_file("tests_utc"), ())
    out["dim_status"] = (_file("dim_status"), ())
    out["opening_sessions"] = (_file("opening_sessions"), ("sessions_utc",))
    out["fact_attempt"] = (_file("fact_attempt"), ("submission_state", "opening_sessions"))
    out["fact_answer"] = (_file("fact_answer"), ("answers_utc", "submission_state"))
    return out


# Query name -> (statement, layers it reads).
_QUERIES: dict[str, tuple[str, ...]] = {
    "tests_started": ("fact_attempt",),
    "tests_completed": ("fact_attempt",),
    "tests_not_completed_by_reason": ("fact_attempt", "dim_status"),
    "submission_timeliness": ("fact_attempt", "tests_utc"),
    "failed_submission_rate": ("fact_attempt", "dim_status"),
    "sessions_per_completed_test": ("fact_attempt", "tests_utc", "sessions_utc"),
    "daily_completed_tests": ("fact_attempt",),
    "daily_test_activity": ("fact_attempt",),
    "answer_timeline": ("fact_answer", "fact_attempt"),
    "questions_slowest": ("fact_answer",),
    "questions_most_correct": ("fact_answer",),
    "questions_most_wrong": ("fact_answer",),
    "questions_most_revisited": ("fact_answer",),
    "time_by_category_difficulty": ("fact_answer",),
    "question_funnel": ("answers_utc", "submission_state", "fact_attempt"),
    "funnel_to_submission": ("fact_attempt",),
    "attempt_duration_stats": ("fact_attempt",),
    "session_detail": ("sessions_utc", "tests_utc"),
    "session_summary": ("sessions_utc",),
    "post_expiry_submissions": ("answers_utc", "sessions_utc"),
    "post_expiry_summary": ("answers_utc", "sessions_utc"),
    "dim_question": (),
    "dim_session_context": ("sessions_utc",),
    "dim_status": ("dim_status",),
    "dim_date": ("answers_utc", "sessions_utc", "tests_utc"),
    "fact_session": ("sessions_utc",),
    "question_option_distribution": (),
}

# Statements written here rather than in a file: thin selections over a layer.
_INLINE = {
    "dim_status": "SELECT status_id, status_name FROM dim_status",
    "answer_timeline_one_attempt": (
        "SELECT * FROM answer_timeline_all WHERE submission_id = (SELECT min(st.id) FROM submission_state st "
        "WHERE st.id IN (SELECT submission_id FROM answer_details)) AND student_id = (SELECT st.student_id "
        "FROM submission_state st WHERE st.id = (SELECT min(s2.id) FROM submission_state s2 WHERE s2.id IN "
        "(SELECT submission_id FROM answer_details)))"),
    "question_funnel_one_test": (
        "SELECT question_sequence_num, question_text, students_at_step, percentage_from_start, "
        "percentage_from_previous_step FROM question_funnel_all WHERE test_id = (SELECT test_id FROM "
        "answer_details GROUP BY test_id ORDER BY count(*) DESC, test_id LIMIT 1) ORDER BY question_sequence_num"),
}
_INLINE_DEPS = {
    "dim_status": ("dim_status",),
    "answer_timeline_one_attempt": ("answer_timeline_all", "submission_state"),
    "question_funnel_one_test": ("question_funnel_all",),
}


def _with(deps: tuple[str, ...], extra: dict[str, tuple[str, tuple[str, ...]]]) -> str:
    known = {**layers(), **extra}
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in known[n][1]:
            visit(d)
        order.append(n)

    for d in deps:
        visit(d)
    if not order:
        return ""
    return "WITH " + ",\n".join(f"{n} AS (\n{known[n][0].strip()}\n)" for n in order) + "\n"


def compose(name: str) -> str:
    extra = {
        "answer_timeline_all": (_file("answer_timeline"), _QUERIES["answer_timeline"]),
        "question_funnel_all": (_file("question_funnel"), _QUERIES["question_funnel"]),
    }
    if name in _INLINE:
        return _with(_INLINE_DEPS[name], extra) + _INLINE[name]
    body = _file(name)
    deps = _QUERIES[name]
    if body.lstrip().upper().startswith("WITH "):
        # The statement has its own WITH list: merge the layers in front of it.
        head = _with(deps, extra)
        if head:
            return head.rstrip("\n") + ",\n" + body.lstrip()[5:]
        return body
    return _with(deps, extra) + body


def reference_sql() -> dict[str, str]:
    return {n: compose(n) for n in list(_QUERIES) + list(_INLINE)}
