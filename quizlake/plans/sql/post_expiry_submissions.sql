SELECT a.id AS answer_id, a.submission_id, a.session_id, a.submitted_at AS question_submission_timestamp,
       s.start_time + to_minutes(s.ttl_minutes) AS session_expiry_time,
       CAST(floor(epoch(a.submitted_at)) - floor(epoch(s.start_time + to_minutes(s.ttl_minutes))) AS BIGINT)
         AS seconds_after_expiry
FROM answers_utc a JOIN sessions_utc s ON a.session_id = s.id
WHERE s.start_time IS NOT NULL AND s.ttl_minutes IS NOT NULL
  AND a.submitted_at > s.start_time + to_minutes(s.ttl_minutes)
