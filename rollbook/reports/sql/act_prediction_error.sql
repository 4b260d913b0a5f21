-- uses: load_aspire_plus, load_act
WITH outcomes AS (
    SELECT *, (SELECT max(composite_score) FROM load_act sitting
               WHERE sitting.ssid = early.ssid
                 AND sitting.school_year > early.school_year) AS actual
    FROM load_aspire_plus early
    WHERE school_number IS NOT NULL AND grade IS NOT NULL AND composite_predicted_act IS NOT NULL
)
SELECT school_year, school_number, grade, count(*) AS students,
       avg(actual - composite_predicted_act) AS mean_error,
       avg(abs(actual - composite_predicted_act)) AS mean_abs_error,
       count(*) FILTER (actual BETWEEN composite_predicted_act_low AND composite_predicted_act_high)
           AS within_range
FROM outcomes WHERE actual IS NOT NULL
GROUP BY ALL
