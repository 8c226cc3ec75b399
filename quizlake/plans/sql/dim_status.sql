SELECT id AS status_id, arg_max(status_name, (updated_at, status_name) ORDER BY updated_at) AS status_name
FROM attempt_status GROUP BY id
