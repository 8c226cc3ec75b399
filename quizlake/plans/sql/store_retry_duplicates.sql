WITH g AS (
  SELECT id, submission_id, question_id, submitted_at,
         min(id) OVER (PARTITION BY submission_id, question_id, session_id, opened_at, selected_option) AS first_id
  FROM answers_utc
)
SELECT g.id AS answer_id, g.first_id AS duplicate_of, g.submission_id, g.question_id,
       CAST(floor(epoch(g.submitted_at)) - floor(epoch(f.submitted_at)) AS BIGINT) AS seconds_apart
FROM g JOIN answers_utc f ON f.id = g.first_id
WHERE g.id > g.first_id
