SELECT f.test_id, t.test_name, count(DISTINCT f.student_id) AS unique_students_who_completed,
       count(DISTINCT s.id) AS total_sessions_for_test,
       CAST(count(DISTINCT s.id) AS DOUBLE) / count(DISTINCT f.student_id) AS avg_sessions_per_student_per_test
FROM fact_attempt f JOIN tests_utc t ON f.test_id = t.id
LEFT JOIN sessions_utc s ON f.session_id = s.id
WHERE f.is_test_completed
GROUP BY f.test_id, t.test_name
HAVING count(DISTINCT f.student_id) > 0
ORDER BY avg_sessions_per_student_per_test DESC, test_id
