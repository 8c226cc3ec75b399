SELECT s.id AS session_id, s.student_id, s.test_id, t.test_name, s.start_time AS session_start_time,
       s.end_time AS session_end_time, s.ttl_minutes AS session_ttl_minutes,
       CAST(floor(epoch(s.end_time)) - floor(epoch(s.start_time)) AS BIGINT) AS actual_session_duration_seconds,
       s.last_active_page, s.is_active, count(DISTINCT a.question_id) AS questions_answered_in_session
FROM sessions_utc s LEFT JOIN answer_details a ON s.id = a.session_id
LEFT JOIN tests_utc t ON s.test_id = t.id
GROUP BY ALL
ORDER BY session_start_time DESC, session_id
