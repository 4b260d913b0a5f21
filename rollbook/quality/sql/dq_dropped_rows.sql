WITH reasons (table_name, reason) AS (
    SELECT 'sis_students',
           CASE WHEN @int{grade} = -1 THEN 'preschool' WHEN local_id IS NULL THEN 'no_id' END
    FROM sis_students
    UNION ALL
    SELECT 'attendance_periods',
           CASE WHEN suniq IS NULL THEN 'no_id' WHEN ddate IS NULL THEN 'no_date' END
    FROM attendance_periods
    UNION ALL
    SELECT 'acadience_benchmarks',
           CASE WHEN @text{benchmark_period} IS NULL THEN 'no_period'
                WHEN @bigint{ssid} IS NULL THEN 'no_id'
                WHEN coalesce(@strip{@text{school_name}}, '') = '' THEN 'no_school'
                WHEN @text{school_year} IS NULL THEN 'no_year' END
    FROM acadience_benchmarks
    UNION ALL
    SELECT 'acadience_monitoring',
           CASE WHEN @bigint{ssid} IS NULL THEN 'no_id'
                WHEN @text{measure} IS NULL THEN 'no_measure'
                WHEN coalesce(@strip{@text{school_name}}, '') = '' THEN 'no_school'
                WHEN @date{assessment_date} IS NULL THEN 'no_date'
                WHEN @text{school_year} IS NULL THEN 'no_year' END
    FROM acadience_monitoring
    UNION ALL
    SELECT 'wida_scores',
           CASE WHEN short_title IS DISTINCT FROM 'WIDA ACCESS' THEN 'other_test'
                WHEN regexp_full_match(title, 'Proficiency Level - (Overall|Listening|Speaking|'
                     || 'Reading|Writing|Comprehension|Literacy|Oral)') IS NOT TRUE
                    THEN 'unknown_title'
                WHEN coalesce(score, '') IN ('', 'NA') THEN 'blank_score'
                WHEN @number{score} IS NULL THEN 'no_score'
                WHEN local_id IS NULL THEN 'no_id'
                WHEN test_year IS NULL THEN 'no_year' END
    FROM wida_scores
    UNION ALL
    SELECT 'toscrf_sheets',
           CASE WHEN coalesce(descriptive_term, '') = '' THEN 'no_term'
                WHEN @bigint{local_id} IS NULL THEN 'no_id' END
    FROM toscrf_sheets
    UNION ALL
    SELECT 'aspire_plus_results', CASE WHEN @bigint{local_id} IS NULL THEN 'no_id' END
    FROM aspire_plus_results
    UNION ALL
    SELECT 'rise_results',
           CASE WHEN @bigint{ssid} IS NULL THEN 'no_id'
                WHEN @smallint{grade} IS NULL THEN 'no_grade' END
    FROM rise_results
)
SELECT table_name, coalesce(reason, 'passed') AS reason, count(*) AS row_count
FROM reasons GROUP BY ALL
