WITH answered AS (SELECT DISTINCT submission_id FROM answer_details)
SELECT f.test_id, count(DISTINCT f.student_id) AS total_starters,
       count(DISTINCT CASE WHEN an.submission_id IS NOT NULL THEN f.student_id END) AS students_answered,
       count(DISTINCT CASE WHEN f.is_test_submitted THEN f.student_id END) AS students_submitted,
       CAST(count(DISTINCT CASE WHEN f.is_test_submitted THEN f.student_id END) AS DOUBLE) * 100.0
         / NULLIF(count(DISTINCT f.student_id), 0) AS percentage_submitted
FROM fact_attempt f LEFT JOIN answered an ON f.submission_id = an.submission_id
GROUP BY f.test_id
