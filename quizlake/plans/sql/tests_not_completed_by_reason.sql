SELECT ds.status_name AS completion_reason, count(DISTINCT f.submission_id) AS num_tests_not_completed
FROM fact_attempt f JOIN dim_status ds ON f.status_id = ds.status_id
WHERE f.is_test_completed = FALSE
GROUP BY ds.status_name
ORDER BY num_tests_not_completed DESC, completion_reason NULLS FIRST
