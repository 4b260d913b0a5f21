-- uses: load_students, load_attendance_daily, load_enrollment, load_toscrf, load_acadience_reading
WITH signs (local_id, sign) AS (
    SELECT local_id, 'chronic_absence' FROM load_attendance_daily
    GROUP BY local_id HAVING 10 * sum(absences) >= sum(periods)
    UNION ALL
    SELECT local_id, 'changed_school' FROM load_enrollment WHERE is_part_time IS NOT TRUE
    GROUP BY local_id HAVING count(DISTINCT @bigint{school_code}) > 1
    UNION ALL
    SELECT local_id, 'low_fluency' FROM load_toscrf
    WHERE school_year = '25-26' AND index_score IS NOT NULL
    GROUP BY local_id
    HAVING first(quartile ORDER BY list_position(['EOY', 'MOY', 'BOY'], assessment_window)) = 1
    UNION ALL
    SELECT local_id, 'low_benchmark'
    FROM load_acadience_reading JOIN load_students USING (ssid)
    JOIN (VALUES ('End', 1), ('Middle', 2), ('Beginning', 3)) periods (benchmark_period, age)
        USING (benchmark_period)
    WHERE school_year = '2025-2026' AND reading_composite_score IS NOT NULL
    GROUP BY local_id HAVING first(reading_composite_quartile ORDER BY age) = 1
)
SELECT local_id, school_id, grade, list(sign ORDER BY sign) AS signs
FROM load_students JOIN signs USING (local_id)
WHERE is_active
GROUP BY ALL HAVING count(*) >= 2
