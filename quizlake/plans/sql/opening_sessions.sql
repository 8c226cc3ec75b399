SELECT student_id, test_id, start_time, min(id) AS session_id FROM sessions_utc GROUP BY ALL
