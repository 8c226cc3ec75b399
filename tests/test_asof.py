"""The as-of lookup against a search through all versions."""

import datetime as dt
import random

from quizlake.operators.asof import as_of


def test_last_version_by_then(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)

    def hours():  # many times are equal, and many fall on midnight
        return start + dt.timedelta(hours=6 * rng.randrange(40))

    versions = [(k, t, f"{k}-{t}") for k, t in {(rng.choice((1, 1, 2, 3)), hours()) for _ in range(40)}]
    rows = [(i, rng.choice((1, 1, 1, 2, 3, 4, None)), rng.choice((hours(), hours(), None))) for i in range(300)]
    rows += rows[:5]  # repeated rows stay
    left = spark.createDataFrame(rows, "id long, who long, at timestamp")
    right = spark.createDataFrame([*versions, (None, start, "nobody"), (1, None, "never")], "who long, since timestamp, name string")
    got = sorted((r.id, r.version and r.version.name) for r in as_of(left, right, "who", "at", "since").collect())

    def search(who, at):
        known = [(t, name) for k, t, name in versions if at is not None and k == who and t <= at]
        return max(known)[1] if known else None

    assert got == sorted((i, search(who, at)) for i, who, at in rows)
    assert as_of(left, right.limit(0), "who", "at", "since").where("version is null").count() == len(rows)
    assert as_of(left.limit(0), right, "who", "at", "since").count() == 0
