SELECT avg(floor(epoch(end_time)) - floor(epoch(start_time))) AS avg_session_duration_seconds,
       count(DISTINCT id) AS total_sessions, count(DISTINCT test_id) AS total_tests_engaged,
       CAST(count(DISTINCT id) AS DOUBLE) / NULLIF(count(DISTINCT student_id), 0) AS avg_sessions_per_student_overall
FROM sessions_utc
