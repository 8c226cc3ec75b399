SELECT id, student_id, test_id, status_id, start_time, submission_time, is_completed, is_submitted,
       total_score, created_at, updated_at
FROM submission_latest WHERE op <> 'd'
