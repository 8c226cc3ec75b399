WITH d AS (
  SELECT CAST(submitted_at AS DATE) AS d FROM answers_utc
  UNION ALL SELECT CAST(start_time AS DATE) FROM sessions_utc
  UNION ALL SELECT CAST(deadline AS DATE) FROM tests_utc
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM d)
SELECT CAST(year(x) * 10000 + month(x) * 100 + day(x) AS INTEGER) AS date_id, CAST(x AS DATE) AS full_date,
       CAST(dayofweek(x) + 1 AS INTEGER) AS day_of_week, CAST(month(x) AS INTEGER) AS month, CAST(year(x) AS INTEGER) AS year
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(x)
WHERE b.lo IS NOT NULL
