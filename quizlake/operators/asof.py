"""Lookup of the version that was the latest at a row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Add the struct ``version``: of the ``versions`` with the row's ``key``, the last with ``since <= at``.

    Rows and versions are merged in time order, so no row is compared with all
    versions of its key. They meet per key and UTC day, which splits a key that
    holds a large share of the rows. What stood when a day began is found over one
    row per key and day. The version is null if there is none, or if ``key`` or
    ``at`` is null; no row is lost or doubled as long as ``(key, since)`` is unique.
    """
    day = F.date_trunc("day", "_at")
    merged = (rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
              .unionByName(versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
                           .select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*versions.columns).alias("_version")),
                           allowMissingColumns=True)
              .withColumn("_day", day))
    # The frame ends with all rows of equal time, so a version counts from its first instant on.
    same_day = F.last("_version", ignorenulls=True).over(Window.partitionBy("_key", "_day").orderBy("_at"))
    days = merged.groupBy("_key", "_day").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null")
    return (merged.withColumn("_same_day", same_day).where("_row is not null").join(carried, ["_key", "_day"], "left")
            .select("_row.*", F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.coalesce("_same_day", "_carried")).alias("version")))
