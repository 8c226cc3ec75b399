"""Builders of small change logs for tests. All messages here are made up for
the tests; they imitate the connector's JSON envelope."""

from __future__ import annotations

import datetime as dt
import json

from quizlake.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 4, 10, 0, 0)
TOPIC = "quizsrv.public.students"


def student(i, name, email="a@example.org"):
    return {"id": i, "student_name": name, "email": email, "enrollment_date": "2025-01-01T00:00:00Z",
            "created_at": "2025-01-02T00:00:00Z", "updated_at": "2025-01-03T00:00:00Z"}


def envelope(op, ts_ms, before=None, after=None):
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts_ms, "transaction": None})


def messages(spark, rows, topic=TOPIC):
    """rows: (offset, value text or None[, partition]) -> message DataFrame."""
    data = []
    for r in rows:
        off, val = r[0], r[1]
        part = r[2] if len(r) > 2 else 0
        data.append((b'{"id":1}', None if val is None else val.encode("utf-8"), topic, part, off,
                     T0 + dt.timedelta(seconds=off), 0))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def c(i, name, ts, **kw):
    return envelope("c", ts, after=student(i, name, **kw))


def r_(i, name, ts, **kw):
    return envelope("r", ts, after=student(i, name, **kw))


def u(i, old, new, ts, **kw):
    return envelope("u", ts, before=student(i, old, **kw), after=student(i, new, **kw))


def d(i, name, ts):
    return envelope("d", ts, before=student(i, name))
