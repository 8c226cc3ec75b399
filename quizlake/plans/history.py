"""History jobs: type 2 student and teacher dimensions, the first load, the
run-by-run merge, and the gold type 2 publication."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.operators import cdc, offsets, scd2
from quizlake.plans.warehouse import Warehouse
from quizlake.schemas import STUDENTS, TEACHERS, TableSpec
from quizlake.session import run_dir
from quizlake.sources.sinks import write_table
from quizlake.sources.tables import list_dirs, path_exists, read_messages


def dimension_history(w: Warehouse, spec: TableSpec) -> DataFrame:
    changes = cdc.valid_changes(w.decoded(spec)).dropDuplicates(cdc.POSITION)
    return scd2.history(changes, spec, w.now)


def run_scd2_dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the students' history in a fresh folder and return it as stored."""
    return history_run(spark, data_dir, STUDENTS, run_dir(spark, "scd2_dim_student"))


def run_scd2_dim_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the teachers' history in a fresh folder and return it as stored."""
    return history_run(spark, data_dir, TEACHERS, run_dir(spark, "scd2_dim_teacher"))


def run_scd2_initial_load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the students' history table with one open version each and return it as stored."""
    w = Warehouse(spark, data_dir)
    path = f"{run_dir(spark, 'scd2_initial_load')}/history"
    write_table(scd2.initial_load(w.latest(STUDENTS), STUDENTS, w.now), path)
    return spark.read.parquet(path)


def dim_student_history(history_rows: DataFrame) -> DataFrame:
    return history_rows.select(
        "surrogate_id", "student_id", "student_name", "email", "enrollment_date",
        F.col("start_date").alias("valid_from"), F.col("end_date").alias("valid_to"), "is_current")


def run_dim_student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from quizlake.plans.refresh import publish

    return publish(spark, "dim_student_history",
                   dim_student_history(dimension_history(Warehouse(spark, data_dir), STUDENTS)))


def history_run(spark: SparkSession, data_dir: str, spec: TableSpec, root: str, upto=None) -> DataFrame:
    """One scheduled run of ``spec``'s history below ``root``.

    Lands the messages that no earlier run has landed, and of these only those
    with a broker timestamp of at most ``upto`` (all if it is None). A message
    that arrives late or was held back is therefore never missed. The run writes
    its bronze messages, the offsets landed so far, the messages' typed changes, each key's last applied change and
    the merged history to folders of its own. It counts once its history is
    written, so an interrupted run leaves nothing behind for others.
    """
    w = Warehouse(spark, data_dir)
    runs = sorted((n for n in list_dirs(spark, root) if n.startswith("run-")
                   and path_exists(spark, f"{root}/{n}/history/_SUCCESS")), key=lambda n: int(n.split("-")[1]))
    prev = runs[-1] if runs else None
    k = int(prev.split("-")[1]) + 1 if prev else 0
    name = f"run-{k:06d}-{uuid.uuid4().hex[:8]}"
    run = f"{root}/{name}"
    bronze = cdc.bronze_ingest(read_messages(spark, data_dir, spec.source_table), w.now)
    if upto is not None:
        bronze = bronze.where(F.col("kafka_timestamp") <= F.lit(upto).cast("timestamp"))
    known = spark.read.parquet(f"{root}/{prev}/landed") if prev else None
    write_table(offsets.unlanded(bronze, known), f"{run}/bronze")
    landed = spark.read.schema(bronze.schema).parquet(f"{run}/bronze")
    ranges = offsets.landed_ranges(landed)
    write_table(offsets.merge_ranges(ranges.unionByName(known)) if prev else ranges, f"{run}/landed")
    # Typed changes of this run, bucketed by key: a later rebuild of a few keys
    # reads only their buckets and parses no JSON again.
    # Repartitioning on the bucket writes one file per bucket and run instead of
    # one per task and bucket.
    changes = (cdc.decode(landed, spec).dropDuplicates(cdc.POSITION).where("is_change").drop("reason", "is_change", "value")
               .withColumn("_bucket", key_bucket(F.col("id"))))
    changes.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{root}/changes/_run={name}")
    every = (spark.read.schema(changes.schema).option("basePath", f"{root}/changes")
             .parquet(*(f"{root}/changes/_run={n}" for n in [*runs, name])))
    new = spark.read.schema(changes.schema).parquet(f"{root}/changes/_run={name}")
    if prev is None:
        h = scd2.history(new, spec, w.now)
        l_ = cdc.reduce_latest(new, spec)
    else:
        hist = spark.read.parquet(f"{root}/{prev}/history")
        last = spark.read.parquet(f"{root}/{prev}/last_applied")
        h = scd2.merge(hist, last, new, every, spec, w.now, bucket_of=key_bucket)
        l_ = _merge_latest(last, new, spec)
    write_table(l_, f"{run}/last_applied")
    write_table(h, f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def incremental_history(spark: SparkSession, data_dir: str, spec: TableSpec, cuts: list,
                        root: str) -> DataFrame:
    """Runs :func:`history_run` once per cut and once more for the rest."""
    out = None
    for upto in [*cuts, None]:
        out = history_run(spark, data_dir, spec, root, upto)
    return out


def hourly_history_refresh(spark: SparkSession, data_dir: str, root: str, upto=None) -> DataFrame:
    """The scheduled history job: teachers, then students, each merged from the
    messages landed since its previous run. Returns each history's size."""
    from quizlake.schemas import TEACHERS as T_SPEC

    parts = []
    for spec in (T_SPEC, STUDENTS):
        h = history_run(spark, data_dir, spec, f"{root}/{spec.name}", upto)
        parts.append(h.agg(F.count(F.lit(1)).alias("versions"),
                           F.count_if("is_current").alias("current"))
                     .select(F.lit(spec.name).alias("table_name"), "versions", "current"))
    return parts[0].unionByName(parts[1])


KEY_BUCKETS = 64


def key_bucket(key):
    """Stable bucket of a key for the bucketed change table."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def _merge_latest(last: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Last applied change per key after adding ``new`` (both reduced by max_by)."""
    return cdc.reduce_latest(last.unionByName(cdc.reduce_latest(new, spec)), spec)


def default_cuts(spark: SparkSession, data_dir: str, spec: TableSpec, runs: int = 3) -> list:
    """Equal slices of the broker-time range (one row of bounds is read)."""
    b = (read_messages(spark, data_dir, spec.source_table)
         .agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect()[0])
    if b.lo is None:
        return []
    span = (b.hi - b.lo) / runs
    return [b.lo + span * i for i in range(1, runs)]


def run_scd2_incremental_students(spark: SparkSession, data_dir: str, cuts: list | None = None) -> DataFrame:
    if cuts is None:
        cuts = default_cuts(spark, data_dir, STUDENTS)
    return incremental_history(spark, data_dir, STUDENTS, cuts, run_dir(spark, "scd2_incremental"))


def run_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly history run for teachers and students into a fresh folder."""
    return hourly_history_refresh(spark, data_dir, run_dir(spark, "history_refresh"))
