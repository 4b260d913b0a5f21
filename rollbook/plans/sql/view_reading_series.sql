-- uses: reading_points, load_acadience_monitoring, load_students
WITH points AS (
    SELECT *, 'Benchmark' AS series FROM reading_points
    WHERE school_year = (SELECT max(school_year) FROM stored_benchmarks)
    UNION ALL
    SELECT ssid, school_year, assessment_date, measure, score, 'Progress Monitoring'
    FROM load_acadience_monitoring
    WHERE subject = 'reading'
      AND school_year = (SELECT max(school_year) FROM load_acadience_monitoring)
)
SELECT ssid, display_last || ', ' || display_first AS student_name,
       school_year, assessment_date, measure, series, score
FROM points LEFT JOIN load_students USING (ssid)
