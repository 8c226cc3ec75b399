"""Dashboard metrics over the star schema.

The DataFrame functions take gold tables; the ``(spark, data_dir)`` functions
at the bottom run them from raw inputs. Ratios use double arithmetic and return
null instead of failing when the denominator is 0. Top-k lists break ties on the
lower id so their content is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlake.functions import epoch_diff, pct, ratio
from quizlake.plans.warehouse import Warehouse

TOP_K = 10


# ---------------------------------------------------------------- completion

def tests_started(attempts: DataFrame) -> DataFrame:
    return attempts.agg(F.count_distinct("submission_id").alias("total_tests_started"))


def tests_completed(attempts: DataFrame) -> DataFrame:
    return (attempts.where(F.col("is_test_completed"))
            .agg(F.count_distinct("submission_id").alias("total_tests_completed")))


def tests_not_completed_by_reason(attempts: DataFrame, status: DataFrame) -> DataFrame:
    a = attempts.where(~F.col("is_test_completed")).select("submission_id", "status_id")
    return (a.join(status, "status_id")
            .groupBy(F.col("status_name").alias("completion_reason"))
            .agg(F.count_distinct("submission_id").alias("num_tests_not_completed"))
            .orderBy(F.desc("num_tests_not_completed"), F.asc_nulls_first("completion_reason")))


def submission_timeliness(attempts: DataFrame, tests: DataFrame) -> DataFrame:
    a = attempts.where(F.col("is_test_submitted")).select("test_id", "test_submission_timestamp")
    t = tests.select("test_id", "test_name", "deadline")
    on_time = F.count_if(F.col("test_submission_timestamp") <= F.col("deadline"))
    late = F.count_if(F.col("test_submission_timestamp") > F.col("deadline"))
    g = (a.join(t, "test_id").groupBy("test_id", "test_name")
         .agg(F.count(F.lit(1)).alias("total_submitted_attempts"),
              on_time.alias("submitted_on_time_count"), late.alias("submitted_late_count")))
    return (g.withColumn("percentage_submitted_on_time",
                         pct("submitted_on_time_count", "total_submitted_attempts"))
            .orderBy(F.desc("percentage_submitted_on_time"), "test_id"))


def failed_submission_rate(attempts: DataFrame, status: DataFrame) -> DataFrame:
    sub = attempts.where(F.col("is_test_submitted")).select("status_id")
    name = F.col("status_name")
    failed = name.like("%fail%") | name.like("%error%") | (name == "Expired")
    # All other attempts are one group without a name, so the total comes from the same pass.
    g = (sub.join(status.where(failed), "status_id", "left").groupBy("status_name")
         .agg(F.count(F.lit(1)).alias("count_of_failed_submissions")))
    return (g.withColumn("_total", F.sum("count_of_failed_submissions").over(Window.partitionBy())).where("status_name is not null")
            .select("status_name", "count_of_failed_submissions",
                    pct("count_of_failed_submissions", "_total").alias("percentage_of_total_submitted"))
            .orderBy(F.desc("count_of_failed_submissions"), "status_name"))


def sessions_per_completed_test(attempts: DataFrame, tests: DataFrame, sessions: DataFrame) -> DataFrame:
    a = attempts.where(F.col("is_test_completed")).select("test_id", "student_id", "session_id")
    s = sessions.select(F.col("session_id").alias("known_session"))
    j = (a.join(tests.select("test_id", "test_name"), "test_id")
         .join(s, F.col("session_id") == F.col("known_session"), "left"))
    g = (j.groupBy("test_id", "test_name")
         .agg(F.count_distinct("student_id").alias("unique_students_who_completed"),
              F.count_distinct("known_session").alias("total_sessions_for_test"))
         .where(F.col("unique_students_who_completed") > 0))
    return (g.withColumn("avg_sessions_per_student_per_test",
                         ratio("total_sessions_for_test", "unique_students_who_completed"))
            .orderBy(F.desc("avg_sessions_per_student_per_test"), "test_id"))


def daily_completed_tests(attempts: DataFrame) -> DataFrame:
    return (attempts.where(F.col("is_test_completed"))
            .groupBy(F.to_date("test_submission_timestamp").alias("completion_date"))
            .agg(F.count(F.lit(1)).alias("completed_tests")))


def daily_test_activity(attempts: DataFrame) -> DataFrame:
    """Started, submitted and completed attempts per UTC day, in one pass: each
    attempt emits its start day and its submission day."""
    sub = F.coalesce(F.col("is_test_submitted"), F.lit(False))
    comp = sub & F.coalesce(F.col("is_test_completed"), F.lit(False))
    ev = attempts.select(F.explode(F.array(
        F.struct(F.to_date("test_start_timestamp").alias("d"), F.lit(1).alias("s"),
                 F.lit(0).alias("u"), F.lit(0).alias("c")),
        F.struct(F.to_date("test_submission_timestamp").alias("d"), F.lit(0).alias("s"),
                 sub.cast("int").alias("u"), comp.cast("int").alias("c")))).alias("e"))
    g = (ev.where(F.col("e.d").isNotNull()).groupBy(F.col("e.d").alias("activity_date"))
         .agg(F.sum("e.s").cast("long").alias("tests_started"),
              F.sum("e.u").cast("long").alias("tests_submitted"),
              F.sum("e.c").cast("long").alias("tests_completed")))
    return g.where((F.col("tests_started") > 0) | (F.col("tests_submitted") > 0)
                   | (F.col("tests_completed") > 0))


# ---------------------------------------------------------------- answers and questions

def answer_timeline(answers: DataFrame, questions: DataFrame, attempts: DataFrame) -> DataFrame:
    q = questions.select("question_id", "question_text")
    # The attempt also names the student, so the answers' own lookup of it is not needed.
    a = attempts.select("submission_id", "student_id", "test_start_timestamp")
    j = answers.select("answer_id", "submission_id", "question_id",
                       "question_submission_timestamp", "time_taken_for_question_seconds") \
               .join(q, "question_id").join(a, "submission_id")
    w = Window.partitionBy("submission_id").orderBy("question_submission_timestamp", "answer_id")
    prev = F.coalesce(F.lag("question_submission_timestamp").over(w), F.col("test_start_timestamp"))
    return (j.select(
        "answer_id", "submission_id", "student_id", "question_text", "question_submission_timestamp",
        F.col("time_taken_for_question_seconds").alias("time_on_current_question_seconds"),
        F.coalesce(epoch_diff("question_submission_timestamp", prev), F.lit(0).cast("long"))
        .alias("time_since_last_action_seconds"),
        epoch_diff("question_submission_timestamp", "test_start_timestamp")
        .alias("time_from_test_start_seconds"))
        .orderBy("submission_id", "question_submission_timestamp", "answer_id"))


def _per_question(answers: DataFrame, questions: DataFrame, *aggs) -> DataFrame:
    """Aggregate answers per question first, then attach the question text, so
    the long text is joined once per question instead of once per answer."""
    g = answers.groupBy("question_id").agg(*aggs)
    return g.join(questions.select("question_id", "question_text"), "question_id")


def questions_slowest(answers: DataFrame, questions: DataFrame, k: int = TOP_K) -> DataFrame:
    g = _per_question(answers, questions,
                      F.avg("time_taken_for_question_seconds").alias("average_time_spent_seconds"),
                      F.count(F.lit(1)).alias("total_answer_submissions"))
    return (g.select("question_id", "question_text", "average_time_spent_seconds",
                     "total_answer_submissions")
            .orderBy(F.desc_nulls_last("average_time_spent_seconds"), "question_id").limit(k))


def questions_most_correct(answers: DataFrame, questions: DataFrame, k: int = TOP_K) -> DataFrame:
    g = _per_question(answers, questions, F.count(F.lit(1)).alias("total_answers_for_question"),
                      F.count_if(F.col("is_correct")).alias("total_correct_answers"))
    return (g.select("question_id", "question_text", "total_answers_for_question",
                     "total_correct_answers",
                     pct("total_correct_answers", "total_answers_for_question").alias("percentage_correct"))
            .orderBy(F.desc("percentage_correct"), "question_id").limit(k))


def questions_most_wrong(answers: DataFrame, questions: DataFrame, k: int = TOP_K) -> DataFrame:
    g = _per_question(answers, questions, F.count(F.lit(1)).alias("total_answers_for_question"),
                      F.count_if(~F.col("is_correct")).alias("total_incorrect_answers"))
    return (g.select("question_id", "question_text", "total_answers_for_question",
                     "total_incorrect_answers",
                     pct("total_incorrect_answers", "total_answers_for_question")
                     .alias("percentage_incorrect"))
            .orderBy(F.desc("percentage_incorrect"), "question_id").limit(k))


def questions_most_revisited(answers: DataFrame, questions: DataFrame, k: int = TOP_K) -> DataFrame:
    g = _per_question(answers, questions, F.count_if(F.col("is_revisited")).alias("total_revisits_count"))
    return (g.select("question_id", "question_text", "total_revisits_count")
            .orderBy(F.desc("total_revisits_count"), "question_id").limit(k))


def time_by_category_difficulty(answers: DataFrame, questions: DataFrame) -> DataFrame:
    per_q = answers.groupBy("question_id").agg(
        F.sum("time_taken_for_question_seconds").alias("_s"),
        F.count("time_taken_for_question_seconds").alias("_n"))
    j = per_q.join(questions.select("question_id", "question_category", "difficulty_level"), "question_id")
    g = j.groupBy("question_category", "difficulty_level").agg(
        ratio(F.sum("_s"), F.sum("_n")).alias("avg_time_per_category_difficulty"))
    return g.orderBy(F.desc_nulls_last("avg_time_per_category_difficulty"),
                     F.asc_nulls_first("question_category"), F.asc_nulls_first("difficulty_level"))


def answer_students(answers: DataFrame, submission_state: DataFrame) -> DataFrame:
    """Answers with the student of their current attempt (null if none)."""
    st = submission_state.select(F.col("id").alias("submission_id"), "student_id")
    return answers.select("submission_id", "question_id", "test_id").join(st, "submission_id", "left")


def question_funnel(answers: DataFrame, questions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Distinct students per question step of each test, against the test's
    starters and against the nearest lower step that has answers."""
    steps = questions.select(
        "question_id", "test_id", "question_text",
        F.row_number().over(Window.partitionBy("test_id").orderBy("question_id"))
        .cast("int").alias("question_sequence_num"))
    at_step = (answers.join(steps, ["question_id", "test_id"])
               .groupBy("test_id", "question_sequence_num")
               .agg(F.count_distinct("student_id").alias("students_at_step")))
    starters = attempts.groupBy("test_id").agg(F.count_distinct("student_id").alias("_starters"))
    w = Window.partitionBy("test_id").orderBy("question_sequence_num")
    prev = F.lag("students_at_step", 1).over(w)
    j = (at_step.join(steps.select("test_id", "question_sequence_num", "question_text"),
                      ["test_id", "question_sequence_num"])
         .join(starters, "test_id", "left"))
    return j.select(
        "test_id", "question_sequence_num", "question_text", "students_at_step",
        pct("students_at_step", "_starters").alias("percentage_from_start"),
        pct("students_at_step", F.coalesce(prev, F.col("students_at_step")))
        .alias("percentage_from_previous_step"))


def funnel_to_submission(attempts: DataFrame, answers: DataFrame) -> DataFrame:
    answered = answers.select(F.col("submission_id").alias("_answered")).distinct()
    a = (attempts.select("test_id", "student_id", "submission_id", "is_test_submitted")
         .join(answered, F.col("submission_id") == F.col("_answered"), "left"))
    g = a.groupBy("test_id").agg(
        F.count_distinct("student_id").alias("total_starters"),
        F.count_distinct(F.when(F.col("_answered").isNotNull(), F.col("student_id")))
        .alias("students_answered"),
        F.count_distinct(F.when(F.col("is_test_submitted"), F.col("student_id")))
        .alias("students_submitted"))
    return g.withColumn("percentage_submitted", pct("students_submitted", "total_starters"))


def attempt_duration_stats(attempts: DataFrame, answers: DataFrame) -> DataFrame:
    per_attempt = answers.groupBy("submission_id").agg(
        F.count_distinct("session_id").alias("_sessions"))
    j = attempts.select("submission_id", "test_id", "test_duration_seconds") \
                .join(per_attempt, "submission_id", "left")
    return j.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("test_duration_seconds").alias("submitted_attempts"),
        F.avg("test_duration_seconds").alias("avg_test_duration_seconds"),
        F.avg(F.coalesce(F.col("_sessions"), F.lit(0))).alias("avg_sessions_per_attempt"))


# ---------------------------------------------------------------- sessions

def session_detail(sessions: DataFrame, answers: DataFrame, tests: DataFrame) -> DataFrame:
    """Distinct questions per session are counted before the joins, so the
    session rows are joined once instead of grouped by nine columns."""
    per_session = (answers.select("session_id", "question_id").distinct()
                   .groupBy(F.col("session_id").alias("_sid"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    j = (sessions.join(per_session, F.col("session_id") == F.col("_sid"), "left")
         .join(tests.select("test_id", "test_name"), "test_id", "left"))
    return j.select(
        "session_id", "student_id", "test_id", "test_name", "session_start_time", "session_end_time",
        "session_ttl_minutes",
        epoch_diff("session_end_time", "session_start_time").alias("actual_session_duration_seconds"),
        "last_active_page", "is_active",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("questions_answered_in_session"),
    ).orderBy(F.desc("session_start_time"), "session_id")


def session_summary(sessions: DataFrame) -> DataFrame:
    return sessions.agg(
        F.avg(epoch_diff("session_end_time", "session_start_time")).alias("avg_session_duration_seconds"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("test_id").alias("total_tests_engaged"),
        ratio(F.count_distinct("session_id"), F.count_distinct("student_id"))
        .alias("avg_sessions_per_student_overall"))


def post_expiry_submissions(answers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Answers later than their session's start plus TTL; the boundary is valid."""
    s = (sessions.where(F.col("start_time").isNotNull() & F.col("ttl_minutes").isNotNull())
         .select(F.col("id").alias("sid"),
                 F.expr("timestampadd(MINUTE, ttl_minutes, start_time)").alias("session_expiry_time")))
    j = answers.select("id", "submission_id", "session_id", "test_id", "submitted_at") \
               .join(s, F.col("session_id") == F.col("sid"))
    return j.where(F.col("submitted_at") > F.col("session_expiry_time")).select(
        F.col("id").alias("answer_id"), "submission_id", "session_id",
        F.col("submitted_at").alias("question_submission_timestamp"), "session_expiry_time",
        epoch_diff("submitted_at", "session_expiry_time").alias("seconds_after_expiry"), "test_id")


def post_expiry_summary(answers: DataFrame, sessions: DataFrame) -> DataFrame:
    hits = post_expiry_submissions(answers, sessions).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("answers_after_expiry"),
        F.count_distinct("submission_id").alias("attempts_affected"),
        F.count_distinct("session_id").alias("sessions_affected"))
    totals = answers.groupBy("test_id").agg(F.count(F.lit(1)).alias("_all"))
    return (hits.join(totals, "test_id")
            .select("test_id", "answers_after_expiry", "attempts_affected", "sessions_affected",
                    pct("answers_after_expiry", "_all").alias("share_of_test_answers"))
            .orderBy(F.desc("answers_after_expiry"), "test_id"))


def approx_daily_active_students(answers: DataFrame, submission_state: DataFrame,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per day: a fixed-size sketch per day and task,
    merged after the shuffle, so the cost does not grow with distinct counts.
    A relative standard deviation of 1% keeps estimates well inside 5%."""
    st = submission_state.select(F.col("id").alias("submission_id"), "student_id")
    j = answers.select("submission_id", F.to_date("submitted_at").alias("answer_date")) \
               .join(st, "submission_id", "left")
    return j.groupBy("answer_date").agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_active_students"),
        F.approx_count_distinct("submission_id", rsd).cast("double").alias("approx_active_attempts"))


# ---------------------------------------------------------------- jobs over a data folder

def run_tests_started(spark: SparkSession, data_dir: str) -> DataFrame:
    return tests_started(Warehouse(spark, data_dir).fact_attempt)


def run_tests_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tests_completed(Warehouse(spark, data_dir).fact_attempt)


def run_tests_not_completed_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return tests_not_completed_by_reason(w.fact_attempt, w.dim_status)


def run_submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return submission_timeliness(w.fact_attempt, w.dim_test)


def run_failed_submission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return failed_submission_rate(w.fact_attempt, w.dim_status)


def run_sessions_per_completed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return sessions_per_completed_test(w.fact_attempt, w.dim_test, w.dim_session_context)


def run_daily_completed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aggregate for dashboard reads and return it as stored."""
    from quizlake.plans.refresh import publish

    return publish(spark, "daily_completed_tests", daily_completed_tests(Warehouse(spark, data_dir).fact_attempt))


def run_daily_test_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_test_activity(Warehouse(spark, data_dir).fact_attempt)


def run_answer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return answer_timeline(w.fact_answer, w.dim_question, w.fact_attempt)


def default_attempt(w: Warehouse) -> tuple[int, int]:
    """The dashboard's initial selection: the lowest current attempt id that has
    answers, with its student. One row comes back to the driver."""
    ans = w.table("answer_details", ["submission_id"]).distinct()
    row = (w.submission_state.select(F.col("id").alias("submission_id"), "student_id")
           .join(ans, "submission_id").orderBy("submission_id").limit(1).collect())
    return (row[0][0], row[0][1]) if row else (-1, -1)


def default_test(w: Warehouse) -> int:
    """The dashboard's initial test: the one with the most answers (lowest id on
    ties). One row comes back to the driver."""
    row = (w.table("answer_details", ["test_id"]).groupBy("test_id").count()
           .orderBy(F.desc("count"), "test_id").limit(1).collect())
    return row[0][0] if row else -1


def run_answer_timeline_one_attempt(spark: SparkSession, data_dir: str, p_submission_id: int | None = None,
                                    p_student_id: int | None = None) -> DataFrame:
    """The timeline of one attempt. Parameters are bound as literals in the
    plan (never spliced into SQL text); the filter on ``submission_id`` is a
    window partition key, so it reaches the answer scan. Without parameters the
    dashboard's initial selection is used."""
    w = Warehouse(spark, data_dir)
    if p_submission_id is None or p_student_id is None:
        p_submission_id, p_student_id = default_attempt(w)
    answers = w.fact_answer.where(F.col("submission_id") == F.lit(p_submission_id).cast("long"))
    attempts = w.fact_attempt.where(F.col("submission_id") == F.lit(p_submission_id).cast("long"))
    t = answer_timeline(answers, w.dim_question, attempts)
    return t.where(F.col("student_id") == F.lit(p_student_id).cast("long"))


def run_questions_slowest(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return questions_slowest(w.fact_answer, w.dim_question)


def run_questions_most_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return questions_most_correct(w.fact_answer, w.dim_question)


def run_questions_most_wrong(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return questions_most_wrong(w.fact_answer, w.dim_question)


def run_questions_most_revisited(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return questions_most_revisited(w.fact_answer, w.dim_question)


def run_time_by_category_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return time_by_category_difficulty(w.fact_answer, w.dim_question)


def run_question_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    w.store_submissions()
    answers = answer_students(w.table("answer_details", ["submission_id", "question_id", "test_id"]),
                              w.submission_state)
    return question_funnel(answers, w.dim_question, w.fact_attempt)


def run_question_funnel_one_test(spark: SparkSession, data_dir: str, p_test_id: int | None = None) -> DataFrame:
    """Funnel of one test; the bound test id filters the answer and question
    scans before any join. Without a parameter the busiest test is shown."""
    w = Warehouse(spark, data_dir)
    w.store_submissions()
    if p_test_id is None:
        p_test_id = default_test(w)
    tid = F.lit(p_test_id).cast("long")
    answers = answer_students(
        w.table("answer_details", ["submission_id", "question_id", "test_id"]).where(F.col("test_id") == tid),
        w.submission_state)
    f = question_funnel(answers, w.dim_question.where(F.col("test_id") == tid),
                        w.fact_attempt.where(F.col("test_id") == tid))
    return f.drop("test_id").orderBy("question_sequence_num")


def run_funnel_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return funnel_to_submission(w.fact_attempt, w.table("answer_details", ["submission_id"]))


def run_attempt_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return attempt_duration_stats(w.fact_attempt, w.table("answer_details", ["submission_id", "session_id"]))


def run_session_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return session_detail(w.dim_session_context, w.table("answer_details", ["session_id", "question_id"]),
                          w.dim_test)


def run_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(Warehouse(spark, data_dir).dim_session_context)


def run_post_expiry_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return post_expiry_submissions(w.table("answer_details"), w.table("test_sessions")).drop("test_id")


def run_post_expiry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return post_expiry_summary(w.table("answer_details"), w.table("test_sessions"))


def run_approx_daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return approx_daily_active_students(w.table("answer_details", ["submission_id", "submitted_at"]),
                                        w.submission_state)


def question_option_distribution(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """How often each option letter was chosen per question (distractor
    analysis). The letter is normalised as for correctness; a failed store call
    (no option) is its own row with a null option. Counts are aggregated per
    (question, option) before the question text and key are attached."""
    from quizlake.plans.gold import normalized_option

    opt = F.when(F.col("selected_option").isNotNull(), normalized_option(F.col("selected_option")))
    per = answers.groupBy("question_id", opt.alias("option")).agg(F.count(F.lit(1)).alias("answers"))
    totals = per.groupBy("question_id").agg(F.sum("answers").alias("_total"))
    q = questions.select(F.col("id").alias("question_id"), "correct_answer")
    j = per.join(q, "question_id").join(totals, "question_id")
    return j.select("question_id", "option", "answers",
                    pct("answers", "_total").alias("share_of_question_answers"),
                    F.when(F.col("option").isNotNull() & F.col("correct_answer").isNotNull(),
                           F.col("option") == F.col("correct_answer")).alias("is_correct_option"))


def run_question_option_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return question_option_distribution(w.table("answer_details", ["question_id", "selected_option"]),
                                        w.table("questions", ["id", "correct_answer"]))
