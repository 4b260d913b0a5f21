-- uses: load_acadience_monitoring
WITH lines AS (
    SELECT ssid, school_year, measure, count(*) AS probes,
           min(assessment_date) AS first_date, max(assessment_date) AS last_date,
           first(score ORDER BY day) AS first_score, last(score ORDER BY day) AS last_score,
           7 * (count(*) * sum(day * score) - sum(day) * sum(score))
             / (count(*) * sum(day * day) - sum(day) * sum(day)) AS gain
    FROM (SELECT *, assessment_date - DATE '2020-01-01' AS day FROM load_acadience_monitoring)
    WHERE score IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT * EXCLUDE (gain), if(abs(gain) <= 1e-9, 0, gain) AS weekly_gain FROM lines
