SELECT x.id AS answer_id, x.submission_id, st.student_id, x.question_id, x.test_id, x.session_id,
       CASE WHEN x.selected_option IS NULL OR q.id IS NULL OR q.correct_answer IS NULL THEN NULL
            ELSE upper(regexp_replace(x.selected_option, '^\s+|\s+$', '', 'g')) = q.correct_answer END AS is_correct,
       row_number() OVER (PARTITION BY x.submission_id, x.question_id ORDER BY x.submitted_at, x.id) > 1 AS is_revisited,
       CAST(floor(epoch(x.submitted_at)) - floor(epoch(x.opened_at)) AS BIGINT) AS time_taken_for_question_seconds,
       x.submitted_at AS question_submission_timestamp
FROM answers_utc x
LEFT JOIN questions q ON x.question_id = q.id
LEFT JOIN submission_state st ON x.submission_id = st.id
