"""Stream jobs over a data folder. Each runs its queries until all available
input is processed (``availableNow``) and returns the resulting table; in
production pass a processing-time trigger and leave the queries running."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from quizlake.operators import cdc
from quizlake.plans.warehouse import TOPIC_TABLES, Warehouse
from quizlake.schemas import SPEC_BY_SOURCE, SUBMISSIONS, TableSpec
from quizlake.session import run_dir
from quizlake.sources.streams import message_stream
from quizlake.sources.tables import table_path
from quizlake.streaming import pipelines as p


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def bronze_tables(spark: SparkSession, sources: dict[str, str], root: str,
                  trigger: str | None = None, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """One bronze stream per topic; returns each topic's bronze path."""
    out, queries = {}, []
    for spec_name, src in sources.items():
        target = f"{root}/bronze/{spec_name}"
        queries.append(p.start_bronze(spark, src, target, f"{root}/checkpoints/bronze/{spec_name}",
                                      trigger, max_files_per_trigger))
        out[spec_name] = target
    if trigger is None:
        for q in queries:
            _finish(q)
    return out


def run_stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_bronze")
    srcs = {SPEC_BY_SOURCE[t].name: table_path(data_dir, t) for t in TOPIC_TABLES}
    paths = bronze_tables(spark, srcs, root)
    out = None
    for path in paths.values():
        b = spark.read.parquet(path)
        out = b if out is None else out.unionByName(b)
    return out


def state_stream(spark: SparkSession, source: str, spec: TableSpec, checkpoint: str, trigger: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    return p.start_state(cdc.bronze_ingest(message_stream(spark, source, max_files_per_trigger)), spec, checkpoint, trigger)


def run_stream_silver_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint = run_dir(spark, "stream_silver")
    _finish(state_stream(spark, table_path(data_dir, SUBMISSIONS.source_table), SUBMISSIONS, checkpoint))
    return p.current_state(spark, checkpoint, SUBMISSIONS)


def run_dq_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission state with ``client_version``, which the messages gained at some point."""
    checkpoint = run_dir(spark, "schema_evolution")
    _finish(state_stream(spark, table_path(data_dir, SUBMISSIONS.source_table), SUBMISSIONS, checkpoint))
    return p.current_state(spark, checkpoint, SUBMISSIONS, with_extra=True)


def restart_run(spark: SparkSession, landing: str, root: str, stop_after: int = 2,
                on_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Bronze and state streams over a landing folder, interrupted and resumed.

    Bronze is stopped once ``stop_after`` micro-batches completed, then restarted.
    If ``on_batch`` makes the state stream fail, it is restarted once without it.
    Both go on from their checkpoints, so the result is that of an uninterrupted run.
    """
    spec = SUBMISSIONS
    bronze_path, checkpoint = f"{root}/bronze/{spec.name}", f"{root}/checkpoints/state/{spec.name}"
    bck = f"{root}/checkpoints/bronze/{spec.name}"
    q = p.start_bronze(spark, landing, bronze_path, bck, "1 second", max_files_per_trigger=1)
    deadline = time.time() + 300
    while len([x for x in q.recentProgress if x.get("numInputRows", 0) > 0]) < stop_after \
            and q.isActive:
        if time.time() > deadline:
            q.stop()
            raise TimeoutError(f"bronze did not complete {stop_after} micro-batches in 300 seconds")
        time.sleep(0.2)
    q.stop()
    _finish(p.start_bronze(spark, landing, bronze_path, bck, None, max_files_per_trigger=1))

    def start(hook):
        return p.start_state(p.bronze_stream(spark, bronze_path, max_files_per_trigger=1), spec, checkpoint, None, hook)

    try:
        start(on_batch).awaitTermination()
    except StreamingQueryException:
        if on_batch is None:
            raise
    _finish(start(None))
    return p.current_state(spark, checkpoint, spec)


def incremental_gold(spark: SparkSession, source: str, sessions: DataFrame, root: str,
                     max_files_per_trigger: int | None = None, trigger: str | None = None) -> DataFrame | None:
    spec = SUBMISSIONS
    bronze = cdc.bronze_ingest(message_stream(spark, source, max_files_per_trigger))
    latest = p.latest_changes_stream(cdc.decode(bronze, spec), spec)
    w = (latest.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoints/gold")
         .foreachBatch(p.attempt_fact_batch_function(f"{root}/fact", spec, sessions)))
    q = (w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)).start()
    if trigger is not None:
        return None
    _finish(q)
    return p.attempt_fact(spark, f"{root}/fact")


def run_stream_incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return incremental_gold(spark, table_path(data_dir, SUBMISSIONS.source_table),
                            w.table("test_sessions", ["id", "student_id", "test_id", "start_time"]),
                            run_dir(spark, "stream_gold"))


def live_activity(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                  trigger: str | None = None) -> DataFrame:
    q = (p.sessions_stream(spark, source, max_files_per_trigger).writeStream
         .option("checkpointLocation", f"{root}/checkpoints/live")
         .foreachBatch(p.live_activity_batch_function(spark, f"{root}/sessions", f"{root}/panel")))
    q = (q.trigger(availableNow=True) if trigger is None else q.trigger(processingTime=trigger)).start()
    if trigger is not None:
        return None
    _finish(q)
    from quizlake.sources.batch_folders import batch_path, committed_batches

    last = committed_batches(spark, f"{root}/panel")[-1]
    return spark.read.parquet(batch_path(spark, f"{root}/panel", last))


def run_stream_live_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_activity(spark, table_path(data_dir, "test_sessions"), run_dir(spark, "stream_live"))


def incremental_answers(spark: SparkSession, source: str, questions: DataFrame, attempts: DataFrame,
                        root: str, max_files_per_trigger: int | None = None,
                        trigger: str | None = None) -> DataFrame | None:
    """Answer fact kept current as answers arrive. One stream appends each new
    answer's fact row (looked up against the static question table) through the
    exactly-once file sink; a second keeps each pair's earliest answer in the
    state store. The fact is their join, so a late answer that becomes its pair's
    earliest re-flags the pair's rows. Students are looked up in ``attempts`` when
    the fact is read, so an answer may arrive before its attempt."""
    from quizlake.plans import gold

    answers = p.answers_stream(spark, source, max_files_per_trigger)
    facts = gold.graded_answers(answers, questions)
    rows_path, first_root = f"{root}/rows", f"{root}/first"
    w1 = (facts.writeStream.format("parquet").outputMode("append").option("path", rows_path)
          .option("checkpointLocation", f"{root}/checkpoints/rows"))
    w2 = (p.first_answers_stream(answers).writeStream.outputMode("update")
          .option("checkpointLocation", f"{root}/checkpoints/first")
          .foreachBatch(p.first_answers_batch_function(first_root)))
    if trigger is not None:
        w1.trigger(processingTime=trigger).start()
        w2.trigger(processingTime=trigger).start()
        return None
    q1, q2 = w1.trigger(availableNow=True).start(), w2.trigger(availableNow=True).start()
    _finish(q1)
    _finish(q2)
    return p.answer_fact(spark, rows_path, first_root, attempts)


def run_stream_incremental_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return incremental_answers(spark, table_path(data_dir, "answer_details"),
                               w.table("questions", ["id", "correct_answer"]),
                               w.submission_state.select("id", "student_id"), run_dir(spark, "stream_answers"))
