SELECT id AS question_id, test_id, question_text, options, correct_answer, points, question_category, difficulty_level
FROM questions
