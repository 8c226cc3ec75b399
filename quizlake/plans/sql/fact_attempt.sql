SELECT a.id AS submission_id, a.student_id, a.test_id, o.session_id, a.status_id,
       a.start_time AS test_start_timestamp, a.submission_time AS test_submission_timestamp,
       a.is_completed AS is_test_completed, a.is_submitted AS is_test_submitted, a.total_score,
       CAST(floor(epoch(a.submission_time)) - floor(epoch(a.start_time)) AS BIGINT) AS test_duration_seconds,
       CAST(floor(epoch(a.submission_time)) - floor(epoch(a.start_time)) AS DOUBLE) / 60.0 AS test_duration_minutes
FROM submission_state a
LEFT JOIN opening_sessions o
  ON a.student_id = o.student_id AND a.test_id = o.test_id AND a.start_time = o.start_time
