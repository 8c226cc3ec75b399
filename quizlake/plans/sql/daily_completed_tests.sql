SELECT CAST(test_submission_timestamp AS DATE) AS completion_date, count(*) AS completed_tests
FROM fact_attempt WHERE is_test_completed GROUP BY 1
