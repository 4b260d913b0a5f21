-- uses: load_students
SELECT local_id, ssid, school_id, grade, last_listed_at
FROM load_students
JOIN (SELECT local_id, max(exported_at) AS last_listed_at FROM students_per_export GROUP BY ALL)
    USING (local_id)
WHERE is_active AND last_listed_at < (SELECT max(exported_at) FROM sis_students)
