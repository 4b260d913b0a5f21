-- The id of every row that one nightly refresh stores in an empty warehouse.
-- uses: students_per_export, load_homeroom, load_attendance_daily, load_enrollment, load_wida
-- uses: ranked_benchmark_batches, load_acadience_monitoring, load_act, load_aspire_plus
-- uses: first_rise_rows, load_toscrf
SELECT DISTINCT 'sis' AS source, 'dim_schools' AS table_name, @int{school_id}::VARCHAR AS id
FROM sis_students
WHERE exported_at = (SELECT max(exported_at) FROM sis_students)
  AND id IS NOT NULL AND @int{grade} IS DISTINCT FROM -1
UNION ALL SELECT 'sis', 'dim_students', local_id FROM students_per_export
          WHERE exported_at = (SELECT max(exported_at) FROM sis_students)
UNION ALL SELECT 'homeroom', 'dim_homeroom', local_id FROM load_homeroom
UNION ALL SELECT 'attendance', 'fact_attendance_daily', local_id FROM load_attendance_daily
UNION ALL SELECT 'enrollment', 'fact_enrollment', local_id FROM load_enrollment
UNION ALL SELECT 'wida', 'fact_wida', local_id FROM load_wida
UNION ALL SELECT 'acadience', unnest(['fact_acadience_reading', 'fact_acadience_math']), ssid
          FROM ranked_benchmark_batches
          WHERE batch = (SELECT max(file_name) FROM acadience_benchmarks
                         WHERE file_name LIKE 'export/%')
UNION ALL SELECT 'acadience_pm', 'fact_acadience_pm', ssid FROM load_acadience_monitoring
UNION ALL SELECT 'act', 'fact_act', act_id FROM load_act
UNION ALL SELECT 'aspire_plus', 'fact_aspire_plus', local_id FROM load_aspire_plus
UNION ALL SELECT 'rise', 'fact_rise_' || subject, ssid FROM first_rise_rows
UNION ALL SELECT 'toscrf', 'fact_toscrf', local_id FROM load_toscrf
