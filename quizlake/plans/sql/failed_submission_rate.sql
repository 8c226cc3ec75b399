SELECT ds.status_name, count(*) AS count_of_failed_submissions,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM fact_attempt WHERE is_test_submitted)
         AS percentage_of_total_submitted
FROM fact_attempt f JOIN dim_status ds ON f.status_id = ds.status_id
WHERE f.is_test_submitted
  AND (ds.status_name LIKE '%fail%' OR ds.status_name LIKE '%error%' OR ds.status_name = 'Expired')
GROUP BY ds.status_name
ORDER BY count_of_failed_submissions DESC, status_name
