-- uses: load_acadience_reading, load_acadience_monitoring
WITH probes AS (SELECT * FROM load_acadience_monitoring WHERE subject = 'reading')
SELECT ssid, school_year, benchmark_period, school_name, grade,
       reading_composite_score AS composite_score, reading_composite_date AS benchmark_date,
       (SELECT min(assessment_date) FROM probes
        WHERE probes.ssid = reader.ssid AND assessment_date > reading_composite_date)
           AS next_probe_date
FROM load_acadience_reading reader
WHERE benchmark_period IN ('Beginning', 'Middle') AND reading_composite_quartile = 1
  AND reading_composite_date IS NOT NULL
  AND NOT EXISTS (
      FROM probes
      WHERE probes.ssid = reader.ssid AND assessment_date - reading_composite_date BETWEEN 1 AND 30
  )
