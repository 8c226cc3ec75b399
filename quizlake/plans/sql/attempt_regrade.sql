WITH marked AS (
  SELECT a.submission_id, a.question_id, q.test_id, q.points, a.selected_option, a.submitted_at, a.id,
         CASE WHEN a.selected_option IS NOT NULL AND q.correct_answer IS NOT NULL
              THEN upper(regexp_replace(a.selected_option, '^\s+|\s+$', '', 'g')) = q.correct_answer END AS is_correct
  FROM answers_utc a JOIN questions q ON a.question_id = q.id
), decided AS (
  SELECT submission_id, question_id, test_id, points, count(selected_option) = 0 AS lost,
         arg_max(is_correct, (submitted_at, id)) FILTER (WHERE is_correct IS NOT NULL) AS is_correct
  FROM marked GROUP BY submission_id, question_id, test_id, points
), possible AS (
  SELECT test_id, sum(points) AS points FROM questions WHERE correct_answer IS NOT NULL GROUP BY test_id
)
SELECT s.id AS submission_id, s.student_id, s.test_id, s.total_score AS stored_score,
       coalesce(sum(d.points) FILTER (WHERE d.is_correct), 0) AS regraded_score,
       coalesce(max(p.points), 0) AS possible_score, count(*) FILTER (WHERE d.lost) AS lost_answers,
       coalesce(sum(d.points) FILTER (WHERE d.is_correct), 0) - s.total_score AS score_change
FROM submission_state s
LEFT JOIN decided d ON d.submission_id = s.id AND d.test_id = s.test_id
LEFT JOIN possible p ON p.test_id = s.test_id
WHERE s.is_submitted
GROUP BY s.id, s.student_id, s.test_id, s.total_score
