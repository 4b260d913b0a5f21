SELECT 'sis_students' AS staging_table,
       (row_number() OVER (ORDER BY exported_at))::INTEGER AS snapshot_no,
       count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM sis_students GROUP BY exported_at
UNION ALL
SELECT 'acadience_benchmarks', 1, count(*), min(row_id), max(row_id)
FROM acadience_benchmarks WHERE file_name LIKE 'export/%' GROUP BY file_name
QUALIFY file_name = max(file_name) OVER ()
