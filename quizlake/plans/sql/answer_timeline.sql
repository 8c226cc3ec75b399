SELECT a.answer_id, a.submission_id, a.student_id, q.question_text, a.question_submission_timestamp,
       a.time_taken_for_question_seconds AS time_on_current_question_seconds,
       COALESCE(CAST(floor(epoch(a.question_submission_timestamp)) - floor(epoch(
         lag(a.question_submission_timestamp, 1, f.test_start_timestamp) OVER
           (PARTITION BY a.submission_id ORDER BY a.question_submission_timestamp, a.answer_id))) AS BIGINT), 0)
         AS time_since_last_action_seconds,
       CAST(floor(epoch(a.question_submission_timestamp)) - floor(epoch(f.test_start_timestamp)) AS BIGINT)
         AS time_from_test_start_seconds
FROM fact_answer a JOIN questions q ON a.question_id = q.id
JOIN fact_attempt f ON a.submission_id = f.submission_id
ORDER BY a.submission_id, a.question_submission_timestamp, a.answer_id
