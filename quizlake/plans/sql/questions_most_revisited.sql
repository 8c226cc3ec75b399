SELECT q.id AS question_id, q.question_text, count(*) FILTER (WHERE a.is_revisited) AS total_revisits_count
FROM fact_answer a JOIN questions q ON a.question_id = q.id
GROUP BY q.id, q.question_text
ORDER BY total_revisits_count DESC, question_id LIMIT 10
