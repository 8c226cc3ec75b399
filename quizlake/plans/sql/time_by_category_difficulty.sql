SELECT q.question_category, q.difficulty_level, avg(a.time_taken_for_question_seconds) AS avg_time_per_category_difficulty
FROM fact_answer a JOIN questions q ON a.question_id = q.id
GROUP BY q.question_category, q.difficulty_level
ORDER BY avg_time_per_category_difficulty DESC NULLS LAST, question_category NULLS FIRST, difficulty_level NULLS FIRST
