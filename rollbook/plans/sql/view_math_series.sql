-- uses: stored_benchmarks, load_acadience_monitoring, load_students
WITH points AS (
    SELECT ssid, school_year, assessment_date, measure, score, 'Benchmark' AS series
    FROM stored_benchmarks, LATERAL (VALUES
        ('BQD', bqd_date, bqd_score), ('NIF', nif_date, nif_score), ('NNF', nnf_date, nnf_score),
        ('AQD', aqd_date, aqd_score), ('MNF', mnf_date, mnf_score), ('Comp', comp_date, comp_score),
        ('C&A', ca_date, ca_score), ('Math Composite', math_composite_date, math_composite_score)
    ) point (measure, assessment_date, score)
    WHERE assessment_date IS NOT NULL
      AND school_year = (SELECT max(school_year) FROM stored_benchmarks)
    UNION ALL
    SELECT ssid, school_year, assessment_date, measure, score, 'Progress Monitoring'
    FROM load_acadience_monitoring
    WHERE subject = 'math'
      AND school_year = (SELECT max(school_year) FROM load_acadience_monitoring)
)
SELECT ssid, display_last || ', ' || display_first AS student_name,
       school_year, assessment_date, measure, series, score
FROM points LEFT JOIN load_students USING (ssid)
