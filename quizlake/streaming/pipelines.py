"""Streams: bronze landing, current state, incremental gold, live activity and
incremental answers.

Every query has its own checkpoint. Sinks are either Spark's Parquet file sink
(exactly-once through its commit log) or a ``foreachBatch`` function whose only
effect is one overwrite of its batch's own folder, so a batch replayed after a
failure rewrites identical rows. Production triggers run every
:data:`DEFAULT_TRIGGER`; jobs that must finish use ``availableNow``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlake.operators import cdc
from quizlake.plans import gold
from quizlake.schemas import ANSWER_DETAILS_SCHEMA, BRONZE_SCHEMA, TEST_SESSIONS_SCHEMA, TableSpec
from quizlake.sources.batch_folders import maybe_snapshot, read_batches, write_batch
from quizlake.sources.streams import file_stream, message_stream

DEFAULT_TRIGGER = "30 seconds"
SNAPSHOT_EVERY = 20


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


# ------------------------------------------------------------------ bronze

def start_bronze(spark: SparkSession, source: str, target: str, checkpoint: str,
                 trigger: str | None = DEFAULT_TRIGGER, max_files_per_trigger: int | None = None,
                 name: str | None = None) -> StreamingQuery:
    """One topic's messages appended to its bronze table by the file sink."""
    stream = cdc.bronze_ingest(message_stream(spark, source, max_files_per_trigger))
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", target).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start()


# ------------------------------------------------------------------ state of batch refreshes

def state_rows(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Stored reduced changes (deletes and order kept), resolved per key."""
    return read_batches(spark, state_root)


def resolve_state(rows: DataFrame, spec: TableSpec, with_extra: bool = False) -> DataFrame:
    return cdc.reduce_latest(rows, spec, with_extra, extra_cols=("silver_processed_at",))


def state_batch_function(spark: SparkSession, spec: TableSpec, state_root: str, quarantine_root: str,
                         with_extra: bool = False,
                         on_batch_written: Callable[[int], None] | None = None):
    """``foreachBatch`` body: reduce the batch's valid changes to one per key and
    write them, with the batch's quarantine, to the batch's own folders. Order
    columns and delete markers are kept, so the stored state resolves an older
    change arriving later (also after a delete) correctly."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        decoded = cdc.decode(batch, spec, with_extra).persist()
        try:
            write_batch(cdc.quarantine(decoded), quarantine_root, batch_id)
            reduced = cdc.reduce_latest(cdc.valid_changes(decoded), spec, with_extra) \
                         .withColumn("silver_processed_at", F.current_timestamp())
            write_batch(reduced, state_root, batch_id)
        finally:
            decoded.unpersist()
        if on_batch_written:
            on_batch_written(batch_id)
        maybe_snapshot(spark, state_root, batch_id, lambda r: resolve_state(r, spec, with_extra), SNAPSHOT_EVERY)

    return apply


# ------------------------------------------------------------------ current state of a stream

def keyed_changes(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """The latest change of every id and every rejected message, as one streaming aggregation.

    A valid change is keyed by its ``id``, a rejected message by its position
    (``rejected``). Fields that the table gained later are kept in the map
    ``extra``, so the stored schema does not change when one more appears, and
    rows stored before read it as null.
    """
    decoded = cdc.decode(bronze, spec, with_extra=True).where("value is not null").withColumn("silver_processed_at", F.current_timestamp())
    fields = F.map_from_entries(F.array(*(F.struct(F.lit(c), F.col(c).cast("string")) for c in spec.extra_columns))) if spec.extra_columns \
        else F.lit(None).cast("map<string,string>")
    change = F.struct("op", "ts_ms", "offset", "change_ts", *(c for c in spec.columns if c != spec.key), fields.alias("extra"), "silver_processed_at")
    valid = F.col("is_change")
    return decoded.groupBy(F.when(valid, F.col(spec.key)).alias("id"), F.when(~valid, F.struct(cdc.POSITION)).alias("rejected")).agg(
        F.max_by(F.struct(F.when(valid, change).alias("change"), F.when(~valid, F.struct("value", "reason")).alias("fault")),
                 F.struct(cdc.ORDER)).alias("latest"))


def start_state(bronze: DataFrame, spec: TableSpec, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                on_batch: Callable[[DataFrame, int], None] | None = None, name: str | None = None) -> StreamingQuery:
    """Keep the current state and the quarantine of one topic in the query's own state store.

    The store commits each micro-batch as a whole and writes only the keys that
    the batch touched; a batch that is run again starts from the version before
    it. ``on_batch`` is called with these keys' new rows before the batch is
    committed to the checkpoint.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("noop").mode("overwrite").save()  # running the batch updates the store
        if on_batch:
            on_batch(batch, batch_id)

    w = keyed_changes(bronze, spec).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start()


def _stored(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``id``, ``rejected``, ``change`` and ``fault`` of every key in the store, as of the last finished micro-batch."""
    rows = spark.read.format("statestore").load(checkpoint)
    key, latest = rows.schema["key"].dataType, rows.schema["value"].dataType
    # Spark names the parts of the store itself; their order is that of keyed_changes().
    named = f"struct<id:{key[0].dataType.simpleString()},rejected:{key[1].dataType.simpleString()}>"
    return rows.select(F.col("key").cast(named).alias("key"), F.col("value")[latest[0].name].alias("latest")).select("key.*", "latest.*")


def current_state(spark: SparkSession, checkpoint: str, spec: TableSpec, with_extra: bool = False) -> DataFrame:
    """The public state that :func:`start_state` keeps: deletes removed, order columns hidden."""
    latest = _stored(spark, checkpoint).where("rejected is null").select(F.col("id").alias(spec.key), "change.*")
    for column in spec.extra_columns if with_extra else ():
        latest = latest.withColumn(column, F.col("extra")[column])
    return cdc.state_view(latest, spec, F.col("silver_processed_at"), with_extra=with_extra)


def quarantined(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The messages that :func:`start_state` could not apply, one per position."""
    return _stored(spark, checkpoint).where("rejected is not null").select("rejected.*", "fault.*")


def bronze_stream(spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a bronze table written by :func:`start_bronze` (only files its
    commit log lists are read)."""
    return file_stream(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger)


# ------------------------------------------------------------------ keyed versions

def latest_version(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (``_batch``)."""
    cols = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
            .select(*keys, "_r.*"))


# ------------------------------------------------------------------ incremental gold

def latest_changes_stream(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the latest change by ``(ts_ms, offset)`` over everything seen so
    far, as a streaming aggregation in update mode: each micro-batch emits only
    the keys it touched, and the per-key maximum lives in the streaming state
    store (checkpointed with the query). No stored output is scanned and no
    Python runs per key. ``changes`` may still hold invalid rows (``is_change``
    false); they carry no order and never win."""
    cols = ["op", "ts_ms", "offset", "change_ts", *[c for c in spec.columns if c != spec.key]]
    order = F.struct("ts_ms", "offset")
    if "is_change" in changes.columns:
        order = F.when(F.col("is_change"), order)
    return (changes.groupBy(spec.key)
            .agg(F.max_by(F.struct(*cols), order).alias("_r"))
            .where(F.col("_r").isNotNull())
            .select(spec.key, "_r.*"))


def attempt_fact_batch_function(fact_root: str, spec: TableSpec, sessions: DataFrame):
    """``foreachBatch`` body over :func:`latest_changes_stream`: fact rows for
    the attempts touched in this batch (replaced rows, or removal markers for
    deletes). Other attempts' rows are not written."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both the rows and the removals come from it
        live = cdc.state_view(batch, spec)
        fact = gold.fact_student_test_attempt(live, sessions).withColumn("_deleted", F.lit(False))
        gone = batch.where(F.col("op") == "d").select(F.col("id").alias("submission_id"))
        removed = gone.select("submission_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                 for f in fact.schema.fields
                                                 if f.name not in ("submission_id", "_deleted")],
                              F.lit(True).alias("_deleted")).select(*fact.columns)
        write_batch(fact.unionByName(removed).withColumn("_batch", F.lit(batch_id)), fact_root, batch_id)
        batch.unpersist()
        maybe_snapshot(batch.sparkSession, fact_root, batch_id,
                       lambda r: latest_version(r, ["submission_id"]), SNAPSHOT_EVERY)

    return apply


def attempt_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    rows = read_batches(spark, fact_root)
    return latest_version(rows, ["submission_id"]).where(~F.col("_deleted")).drop("_deleted", "_batch")


# ------------------------------------------------------------------ live activity

def live_activity_batch_function(spark: SparkSession, sessions_root: str, panel_root: str):
    """Keep the latest row per session and rebuild the small live panel from
    them with exact distinct counts.

    Snapshots keep only sessions whose latest row is active: an inactive
    session can only come back through a newer row, which a later batch folder
    then holds. Each batch therefore reads the active sessions and the folders
    written since the last snapshot, not every session ever seen.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in batch.columns if c not in ("id", "_landed")]
        newest = batch.groupBy("id").agg(F.max_by(F.struct(*rest), "_landed").alias("_r")).select("id", "_r.*")
        write_batch(newest.withColumn("_batch", F.lit(batch_id)), sessions_root, batch_id)
        current = latest_version(read_batches(spark, sessions_root, upto=batch_id), ["id"])
        write_batch(live_panel(current), panel_root, batch_id)
        maybe_snapshot(spark, sessions_root, batch_id,
                       lambda r: latest_version(r, ["id"]).where(F.col("is_active")), SNAPSHOT_EVERY)

    return apply


def live_panel(sessions: DataFrame) -> DataFrame:
    return (sessions.where(F.col("is_active")).groupBy("test_id")
            .agg(F.count_distinct("student_id").alias("live_students"),
                 F.count(F.lit(1)).alias("active_sessions")))


def sessions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Session rows with ``_landed``, their order: newer files first replace older
    ones, and within a file later rows replace earlier ones."""
    return file_stream(spark, path, TEST_SESSIONS_SCHEMA, max_files_per_trigger).select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("_landed"))


# ------------------------------------------------------------------ incremental answers

ANSWER_FACT_KEY = ["answer_id"]


def first_answers_stream(answers: DataFrame) -> DataFrame:
    """Earliest answer per (attempt, question) so far, by ``(submitted_at, id)``:
    a streaming aggregation in update mode, so a micro-batch emits only the
    pairs it touched and the state store keeps one small row per pair. A row is
    revisited exactly when it is not its pair's earliest answer, so updating
    the pair's earliest answer re-flags all rows of the pair."""
    return (answers.groupBy("submission_id", "question_id")
            .agg(F.min(F.struct("submitted_at", "id")).alias("_first"))
            .select("submission_id", "question_id", F.col("_first.id").alias("first_answer_id")))


def first_answers_batch_function(first_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("_batch", F.lit(batch_id)), first_root, batch_id)
        maybe_snapshot(batch.sparkSession, first_root, batch_id,
                       lambda r: latest_version(r, ["submission_id", "question_id"]), SNAPSHOT_EVERY)

    return apply


def answers_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, ANSWER_DETAILS_SCHEMA, max_files_per_trigger)


def answer_fact(spark: SparkSession, rows_path: str, first_root: str, attempts: DataFrame) -> DataFrame:
    """The answer fact: appended rows with their attempt's present student,
    flagged against their pair's latest earliest answer."""
    students = attempts.select(F.col("id").alias("submission_id"), "student_id")
    rows = spark.read.parquet(rows_path).join(students, "submission_id", "left")
    first = latest_version(read_batches(spark, first_root), ["submission_id", "question_id"]).drop("_batch")
    j = rows.join(first, ["submission_id", "question_id"], "left")
    flagged = j.withColumn("is_revisited", F.coalesce(F.col("first_answer_id") != F.col("answer_id"),
                                                      F.lit(False)))
    return flagged.select(*gold.ANSWER_FACT_COLUMNS)
