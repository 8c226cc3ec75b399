SELECT id, student_id, test_id, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, ttl_minutes, last_active_page, is_active
FROM test_sessions
