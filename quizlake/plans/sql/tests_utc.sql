SELECT id, test_name, description, total_questions, deadline AT TIME ZONE 'UTC' AS deadline, teacher_id,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM tests
