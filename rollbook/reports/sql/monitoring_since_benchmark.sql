-- uses: load_acadience_monitoring, reading_points
SELECT probe.ssid, probe.school_year, probe.assessment_date, probe.measure, probe.score,
       point.assessment_date AS benchmark_date, point.score AS benchmark_score,
       probe.score - point.score AS gain
FROM load_acadience_monitoring probe
LEFT JOIN reading_points point
    ON point.ssid = probe.ssid AND point.school_year = probe.school_year
   AND point.measure = probe.measure AND point.assessment_date <= probe.assessment_date
   AND point.score IS NOT NULL
WHERE subject = 'reading'
QUALIFY row_number() OVER (
    PARTITION BY probe.ssid, probe.school_year, probe.assessment_date, probe.measure
    ORDER BY point.assessment_date DESC, point.score DESC
) = 1
