SELECT t.id AS test_id, t.test_name, count(*) AS total_submitted_attempts,
       count(*) FILTER (WHERE f.test_submission_timestamp <= t.deadline) AS submitted_on_time_count,
       count(*) FILTER (WHERE f.test_submission_timestamp > t.deadline) AS submitted_late_count,
       CAST(count(*) FILTER (WHERE f.test_submission_timestamp <= t.deadline) AS DOUBLE) * 100.0 / count(*)
         AS percentage_submitted_on_time
FROM fact_attempt f JOIN tests_utc t ON f.test_id = t.id
WHERE f.is_test_submitted
GROUP BY t.id, t.test_name
ORDER BY percentage_submitted_on_time DESC, test_id
