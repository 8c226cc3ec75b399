SELECT count(DISTINCT submission_id) AS total_tests_completed FROM fact_attempt WHERE is_test_completed
