SELECT id AS session_id, student_id, test_id, start_time AS session_start_time, end_time AS session_end_time,
       CAST(floor(epoch(end_time)) - floor(epoch(start_time)) AS BIGINT) AS session_duration_seconds, is_active
FROM sessions_utc
