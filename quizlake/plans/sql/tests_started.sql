SELECT count(DISTINCT submission_id) AS total_tests_started FROM fact_attempt
