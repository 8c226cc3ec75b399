WITH per AS (
  SELECT question_id,
         CASE WHEN selected_option IS NOT NULL
              THEN upper(regexp_replace(selected_option, '^\s+|\s+$', '', 'g')) END AS option,
         count(*) AS answers
  FROM answer_details GROUP BY 1, 2
), totals AS (SELECT question_id, sum(answers) AS total FROM per GROUP BY 1)
SELECT p.question_id, p.option, p.answers, CAST(p.answers AS DOUBLE) * 100.0 / t.total AS share_of_question_answers,
       CASE WHEN p.option IS NOT NULL AND q.correct_answer IS NOT NULL THEN p.option = q.correct_answer END
         AS is_correct_option
FROM per p JOIN questions q ON p.question_id = q.id JOIN totals t ON p.question_id = t.question_id
