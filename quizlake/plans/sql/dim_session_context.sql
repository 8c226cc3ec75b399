SELECT id AS session_id, student_id, test_id, start_time AS session_start_time, end_time AS session_end_time,
       ttl_minutes AS session_ttl_minutes, last_active_page, is_active
FROM sessions_utc
