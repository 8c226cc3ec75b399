SELECT q.id AS question_id, q.question_text, count(*) AS total_answers_for_question,
       count(*) FILTER (WHERE NOT a.is_correct) AS total_incorrect_answers,
       CAST(count(*) FILTER (WHERE NOT a.is_correct) AS DOUBLE) * 100.0 / count(*) AS percentage_incorrect
FROM fact_answer a JOIN questions q ON a.question_id = q.id
GROUP BY q.id, q.question_text
ORDER BY percentage_incorrect DESC, question_id LIMIT 10
