WITH hits AS (
  SELECT a.test_id, a.submission_id, a.session_id
  FROM answers_utc a JOIN sessions_utc s ON a.session_id = s.id
  WHERE s.start_time IS NOT NULL AND s.ttl_minutes IS NOT NULL
    AND a.submitted_at > s.start_time + to_minutes(s.ttl_minutes)
), totals AS (SELECT test_id, count(*) AS n FROM answer_details GROUP BY 1)
SELECT h.test_id, count(*) AS answers_after_expiry, count(DISTINCT h.submission_id) AS attempts_affected,
       count(DISTINCT h.session_id) AS sessions_affected,
       CAST(count(*) AS DOUBLE) * 100.0 / any_value(t.n) AS share_of_test_answers
FROM hits h JOIN totals t ON h.test_id = t.test_id
GROUP BY h.test_id
ORDER BY answers_after_expiry DESC, test_id
