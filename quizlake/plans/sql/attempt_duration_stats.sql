WITH per AS (SELECT submission_id, count(DISTINCT session_id) AS n FROM answer_details GROUP BY 1)
SELECT f.test_id, count(*) AS attempts, count(f.test_duration_seconds) AS submitted_attempts,
       avg(f.test_duration_seconds) AS avg_test_duration_seconds,
       avg(COALESCE(p.n, 0)) AS avg_sessions_per_attempt
FROM fact_attempt f LEFT JOIN per p ON f.submission_id = p.submission_id
GROUP BY f.test_id
