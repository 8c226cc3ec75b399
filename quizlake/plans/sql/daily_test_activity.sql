WITH ev AS (
  SELECT CAST(test_start_timestamp AS DATE) AS d, 1 AS s, 0 AS u, 0 AS c FROM fact_attempt
  UNION ALL
  SELECT CAST(test_submission_timestamp AS DATE), 0,
         CASE WHEN is_test_submitted THEN 1 ELSE 0 END,
         CASE WHEN is_test_submitted AND is_test_completed THEN 1 ELSE 0 END FROM fact_attempt
)
SELECT d AS activity_date, CAST(sum(s) AS BIGINT) AS tests_started, CAST(sum(u) AS BIGINT) AS tests_submitted,
       CAST(sum(c) AS BIGINT) AS tests_completed
FROM ev WHERE d IS NOT NULL GROUP BY d HAVING sum(s) > 0 OR sum(u) > 0 OR sum(c) > 0
