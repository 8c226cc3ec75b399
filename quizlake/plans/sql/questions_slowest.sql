SELECT q.id AS question_id, q.question_text, avg(a.time_taken_for_question_seconds) AS average_time_spent_seconds,
       count(*) AS total_answer_submissions
FROM fact_answer a JOIN questions q ON a.question_id = q.id
GROUP BY q.id, q.question_text
ORDER BY average_time_spent_seconds DESC NULLS LAST, question_id LIMIT 10
