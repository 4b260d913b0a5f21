-- uses: load_homeroom, load_attendance_daily, load_acadience_reading
WITH latest AS (
    SELECT DISTINCT ON (ssid) ssid, reading_composite_score, reading_composite_quartile
    FROM load_acadience_reading
    WHERE school_year = '2025-2026' AND reading_composite_score IS NOT NULL
      AND benchmark_period IN ('End', 'Middle', 'Beginning')
    ORDER BY ssid, list_position(['End', 'Middle', 'Beginning'], benchmark_period)
), attended AS (
    SELECT local_id, sum(absences) AS absences, sum(periods) AS periods
    FROM load_attendance_daily GROUP BY ALL
)
SELECT school_id, homeroom_teacher, count(*) AS students,
       sum(absences) / sum(periods) AS absence_rate, count(reading_composite_score) AS assessed,
       count(*) FILTER (reading_composite_quartile = 1) AS bottom_quartile,
       avg(reading_composite_score) AS mean_composite
FROM load_homeroom LEFT JOIN attended USING (local_id) LEFT JOIN latest USING (ssid)
WHERE school_id IS NOT NULL AND homeroom_teacher IS NOT NULL
GROUP BY ALL
