-- uses: load_act
WITH students AS (
    SELECT act_id, ssid, count(*) AS sittings,
           list(composite_score ORDER BY strptime(test_date, '%B %Y'), composite_score)
               FILTER (composite_score IS NOT NULL) AS composites,
           max(english_score)::INTEGER + max(math_score) + max(reading_score) + max(science_score)
               AS best_sections
    FROM load_act GROUP BY ALL
)
SELECT act_id, ssid, sittings, composites[1] AS first_composite,
       composites[-1] AS latest_composite, list_max(composites) AS best_composite,
       round(best_sections / 4)::SMALLINT AS superscore
FROM students
