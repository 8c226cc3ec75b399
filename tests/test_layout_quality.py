"""Layout round trips, quality reports and plan properties."""


from pyspark.sql import functions as F

from quizlake.plans import dashboard, layout
from quizlake.plans.warehouse import Warehouse
from tests.helpers import spark_rows


def test_partitioned_write_round_trip(spark, sf001):
    got = layout.run_layout_partitioned_write(spark, sf001)
    fact = Warehouse(spark, sf001).fact_answer
    assert spark_rows(got.drop("answer_date")) == spark_rows(fact)
    one_day = got.select("answer_date").first()[0]
    plan = got.where(F.col("answer_date") == one_day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(answer_date" in plan


def test_zorder_and_compact_round_trip(spark, sf001):
    fact = Warehouse(spark, sf001).fact_answer
    assert spark_rows(layout.run_layout_zorder_write(spark, sf001)) == spark_rows(fact)
    for n in (1, 3):
        out = layout.run_layout_compact(spark, sf001, n_files=n)
        assert len(out.inputFiles()) == n
        assert spark_rows(out) == spark_rows(Warehouse(spark, sf001).table("answer_details"))


def test_approx_counts_within_five_percent(spark, sf001):
    w = Warehouse(spark, sf001)
    approx = {r.answer_date: r for r in dashboard.run_approx_daily_active_students(spark, sf001).collect()}
    st = w.submission_state.select(F.col("id").alias("submission_id"), "student_id")
    exact = (w.table("answer_details").join(st, "submission_id", "left")
             .groupBy(F.to_date("submitted_at").alias("d"))
             .agg(F.count_distinct("student_id").alias("s"), F.count_distinct("submission_id").alias("a")).collect())
    assert len(exact) == len(approx)
    for e in exact:
        assert abs(approx[e.d].approx_active_students - e.s) <= 0.05 * max(e.s, 1)
        assert abs(approx[e.d].approx_active_attempts - e.a) <= 0.05 * max(e.a, 1)


def test_plans_stay_in_the_jvm(spark, sf001):
    for fn in (dashboard.run_answer_timeline, dashboard.run_question_funnel, dashboard.run_session_detail):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_one_attempt_filter_reaches_the_answer_scan(spark, sf001):
    df = dashboard.run_answer_timeline_one_attempt(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(submission_id), EqualTo(submission_id" in plan


def test_one_test_filter_reaches_answer_and_question_scans(spark, sf001):
    df = dashboard.run_question_funnel_one_test(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    ans = [s for s in scans if "answer_details" in s]
    qs = [s for s in scans if "questions" in s]
    assert ans and all("EqualTo(test_id" in s for s in ans)
    assert qs and all("EqualTo(test_id" in s for s in qs)


def test_file_numbers_follow_the_data(spark, tmp_path):
    import glob

    from quizlake.operators.layout import write_partitioned, write_z_ordered

    rows = spark.range(6000).selectExpr("id", "id % 50 a", "id % 7 b", "if(id < 5900, 1, id % 3) day").repartition(6)
    for per_file, files in ((6000, 2), (1000, 6), (500, 12)):
        write_z_ordered(rows, f"{tmp_path}/z{files}", "a", "b", "id", rows_per_file=per_file, min_files=2)
        assert len(glob.glob(f"{tmp_path}/z{files}/*.parquet")) == files
    write_partitioned(rows, f"{tmp_path}/days", "day")
    assert {d: len(glob.glob(f"{tmp_path}/days/day={d}/*.parquet")) for d in range(3)} == {0: 1, 1: 1, 2: 1}
    assert spark.read.parquet(f"{tmp_path}/days").count() == 6000
