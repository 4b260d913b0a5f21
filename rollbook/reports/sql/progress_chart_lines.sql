-- uses: view_reading_series, view_math_series
WITH points AS (
    SELECT 'reading' AS subject, * EXCLUDE (school_year) FROM view_reading_series
    UNION SELECT 'math', * EXCLUDE (school_year) FROM view_math_series
)
SELECT subject, ssid, student_name, measure, series,
       list(assessment_date ORDER BY assessment_date) AS dates,
       list(score ORDER BY assessment_date, score NULLS LAST) AS scores,
       last(score ORDER BY assessment_date, score) FILTER (score IS NOT NULL) AS latest_score
FROM points GROUP BY ALL
