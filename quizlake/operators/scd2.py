"""Type 2 history of a captured table.

Per key, changes are walked in ``(ts_ms, offset)`` order; among changes with the
same ``ts_ms`` only the greatest offset counts. A create, read or update opens a
version when nothing is open or a tracked column differs (exactly, null equal
only to null) from the open version; a delete closes the open version. The walk
itself is :func:`quizlake.operators.ordered_walk.walk`, an ordered scan over
range partitions that splits a key with very many changes across tasks.

Because the open version's tracked values always equal those of the key's last
applied change, a run can continue a key's walk from that one stored change;
only keys that receive a change older than it (a replay or a late backlog) need
their log re-walked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlake.functions import surrogate_key
from quizlake.operators.ordered_walk import walk
from quizlake.schemas import DELETE_OP, TableSpec


def _walk_columns(spec: TableSpec) -> list[str]:
    return ["id", "op", "ts_ms", "offset", "change_ts", *spec.tracked, "created_at", "updated_at"]


def version_rows(opening: DataFrame, spec: TableSpec, processed_at: Column | None) -> DataFrame:
    """History columns from opening changes that carry ``end_date``."""
    stamp = (processed_at if processed_at is not None else F.current_timestamp()).cast("timestamp")
    return opening.select(
        surrogate_key("id", "ts_ms", "offset").alias("surrogate_id"),
        F.col("id").alias(spec.history_key), *spec.tracked,
        F.col("created_at").alias("original_created_at"),
        F.col("updated_at").alias("original_updated_at"),
        F.col("change_ts").alias("start_date"), "end_date",
        F.col("end_date").isNull().alias("is_current"), stamp.alias("silver_processed_at"))


def history(changes: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """Full type 2 history from a key's whole change log (see
    :mod:`quizlake.operators.ordered_walk` for how hot keys are split)."""
    return version_rows(walk(changes, spec).where("_opens"), spec, processed_at)


def initial_load(latest: DataFrame, spec: TableSpec, processed_at: Column | None = None) -> DataFrame:
    """First load into an empty history: one open version per key whose latest
    change (see :func:`quizlake.operators.cdc.reduce_latest`) is not a delete."""
    live = latest.where(F.col("op") != DELETE_OP).withColumn("end_date", F.lit(None).cast("timestamp"))
    return version_rows(live, spec, processed_at)


def merge(history_rows: DataFrame, last_applied: DataFrame, new_changes: DataFrame,
          key_log: DataFrame, spec: TableSpec, processed_at: Column | None = None,
          bucket_of=None) -> DataFrame:
    """Merge one run's new changes into a stored history.

    ``last_applied`` holds each key's last applied change (``reduce_latest``
    output); ``key_log`` is the whole typed change log, read only for keys that
    must be rebuilt (and only their buckets, given ``bucket_of``, when it is
    partitioned by ``_bucket``). Keys whose new changes all come after their last applied
    change continue their walk from it; the others are re-walked from the log.
    Returns the complete new history.
    """
    hk = spec.history_key
    new = new_changes.select(*_walk_columns(spec))
    last = last_applied.select(*_walk_columns(spec))
    prev = last.select("id", F.col("ts_ms").alias("_lts"), F.col("offset").alias("_loff"))
    flagged = new.join(prev, "id", "left")
    late_row = (F.col("ts_ms") < F.col("_lts")) | ((F.col("ts_ms") == F.col("_lts"))
                                                   & (F.col("offset") != F.col("_loff")))
    touched = flagged.groupBy("id").agg(F.max(F.coalesce(late_row, F.lit(False))).alias("_late"))
    late = touched.where("_late").select("id")
    in_order = touched.where(~F.col("_late")).select("id")

    # Keys re-walked from the log. When the log is partitioned by a key bucket,
    # only the buckets of late keys are read (at most the number of buckets
    # comes back to the driver).
    log = key_log
    if bucket_of is not None:
        buckets = [r[0] for r in late.select(bucket_of(F.col("id")).alias("b")).distinct().collect()]
        log = key_log.where(F.col("_bucket").isin(buckets))
    rebuilt = history(log.join(late, "id", "left_semi"), spec, processed_at)

    # Keys continued from their last applied change (a seed row that emits nothing).
    seeded = (last.join(in_order, "id", "left_semi").withColumn("_seed", F.lit(True))
              .unionByName(new.join(in_order, "id", "left_semi")
                           .join(prev, "id", "left")
                           .where(F.col("_lts").isNull() | (F.col("ts_ms") > F.col("_lts")))
                           .drop("_lts", "_loff").withColumn("_seed", F.lit(False))))
    ev = walk(seeded, spec, keep=("_seed",)).where(~F.col("_seed"))
    cont = version_rows(ev.where("_opens"), spec, processed_at)
    first_event = ev.groupBy(F.col("id").alias(hk)).agg(F.min("change_ts").alias("_close"))

    # Stored rows: drop re-walked keys, close the open version of continued keys.
    kept = (history_rows.join(late.withColumnRenamed("id", hk), hk, "left_anti")
            .join(first_event, hk, "left"))
    closing = F.col("is_current") & F.col("_close").isNotNull()
    kept = kept.select(
        *[F.col(c) for c in history_rows.columns if c not in ("end_date", "is_current")],
        F.when(closing, F.col("_close")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*history_rows.columns)
    return kept.unionByName(cont).unionByName(rebuilt)
