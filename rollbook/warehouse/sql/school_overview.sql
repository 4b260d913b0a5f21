-- The front page of the dashboard after one nightly refresh of an empty warehouse.
-- uses: students_per_export, load_schools, load_enrollment, load_attendance_daily
-- uses: load_acadience_monitoring
WITH students AS (
    SELECT school_id, trim(iep_disability, ' ') <> '' AS has_iep,
           (SELECT sum(membership) FROM load_enrollment spell
            WHERE spell.local_id = student.local_id AND school_code = student.school_id::VARCHAR)
               AS membership,
           (SELECT [sum(absences), sum(periods)] FROM load_attendance_daily day
            WHERE day.local_id = student.local_id) AS attended,
           ssid IN (
               SELECT ssid FROM load_acadience_monitoring
               QUALIFY subject = 'reading' AND school_year = max(school_year) OVER ()
           ) AS is_monitored
    FROM students_per_export student
    WHERE is_active AND exported_at = (SELECT max(exported_at) FROM sis_students)
)
SELECT school_id, school_name, count(*) AS students,
       count(*) FILTER (has_iep) AS students_with_iep,
       count(*) FILTER (membership >= 160) AS full_year_students,
       count(*) FILTER (is_monitored) AS monitored_readers,
       sum(attended[1]) / sum(attended[2]) AS absence_rate
FROM students JOIN load_schools USING (school_id)
GROUP BY ALL
