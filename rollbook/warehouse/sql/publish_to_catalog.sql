-- uses: nightly_rows, students_per_export, backfill_attendance, backfill_enrollment
-- uses: ranked_benchmark_batches, load_acadience_monitoring
WITH states (is_after) AS (
    VALUES (false), (true)
), latest AS (
    SELECT (SELECT max(exported_at) FROM sis_students) AS exported_at,
           (SELECT max(file_name) FROM acadience_benchmarks WHERE file_name LIKE 'export/%') AS file
), students AS (
    FROM students_per_export SEMI JOIN latest USING (exported_at)
), screenings AS (
    SELECT * FROM ranked_benchmark_batches, states, latest
    WHERE batch = file OR (is_after AND batch = '')
    QUALIFY batch = max(batch) OVER (PARTITION BY is_after, ssid, school_year, benchmark_period)
), points AS (
    SELECT is_after, subject, ssid, unnest(dates) AS day
    FROM (FROM screenings QUALIFY school_year = max(school_year) OVER (PARTITION BY is_after)),
    LATERAL (VALUES
        ('reading', [fsf_date, lnf_date, psf_date, nwf_date, nwf_date, orf_date, orf_date, orf_date,
                     orf_date, maze_date, reading_composite_date]),
        ('math', [bqd_date, nif_date, nnf_date, aqd_date, mnf_date, comp_date, ca_date,
                  math_composite_date])
    ) measures (subject, dates)
    UNION ALL
    SELECT true, subject, ssid, assessment_date FROM load_acadience_monitoring
    QUALIFY school_year = max(school_year) OVER ()
), accountable AS (
    SELECT DISTINCT is_after, student.local_id, school_year
    FROM students student CROSS JOIN states LEFT JOIN backfill_enrollment spell
        ON spell.local_id = student.local_id AND school_code = school_id::VARCHAR
       AND (is_after OR school_year = 2026)
    WHERE is_active
), held (object_name, is_after) AS (
    SELECT table_name, is_after FROM nightly_rows, states
    WHERE source NOT LIKE 'acadience%' AND NOT (is_after AND source IN ('attendance', 'enrollment'))
    UNION ALL SELECT 'fact_attendance_daily', true FROM backfill_attendance
    UNION ALL SELECT 'fact_enrollment', true FROM backfill_enrollment
    UNION ALL SELECT 'fact_acadience_pm', true FROM load_acadience_monitoring
    UNION ALL SELECT unnest(['fact_acadience_reading', 'fact_acadience_math']), is_after
              FROM screenings
    UNION ALL SELECT 'v_acadience_' || subject, is_after
              FROM points LEFT JOIN students USING (ssid) WHERE day IS NOT NULL
    UNION ALL SELECT 'v_students_accountability', is_after FROM accountable
    UNION ALL SELECT 'sis_students', is_after
              FROM sis_students JOIN latest USING (exported_at), states
    UNION ALL SELECT 'acadience_benchmarks', is_after
              FROM acadience_benchmarks JOIN latest ON file_name = file, states
    UNION ALL SELECT 'etl_runs', is_after FROM states, range(14) WHERE is_after OR range < 10
), objects AS (
    SELECT 'warehouse' AS namespace, unnest([
        'dim_schools', 'dim_students', 'dim_homeroom', 'fact_attendance_daily', 'fact_enrollment',
        'fact_wida', 'fact_acadience_reading', 'fact_acadience_math', 'fact_acadience_pm',
        'fact_act', 'fact_aspire_plus', 'fact_rise_ela', 'fact_rise_math', 'fact_rise_science',
        'fact_rise_writing', 'fact_toscrf', 'v_acadience_reading', 'v_acadience_math',
        'v_students_accountability'
    ]) AS object_name
    UNION ALL SELECT 'staging', unnest(['sis_students', 'acadience_benchmarks', 'etl_runs'])
)
SELECT namespace, object_name,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM objects LEFT JOIN held USING (object_name)
GROUP BY ALL
