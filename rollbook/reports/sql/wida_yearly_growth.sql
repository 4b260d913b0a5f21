-- uses: load_wida
SELECT local_id, school_year, (row_number() OVER years)::INTEGER AS test_no, overall,
       lag(school_year) OVER years AS previous_year, lag(overall) OVER years AS previous_overall,
       overall - previous_overall AS growth,
       ['listening', 'speaking', 'reading', 'writing'][list_position(skills, least(
           listening, speaking, reading, writing, 'infinity'::DOUBLE
       ))] AS weakest_skill
FROM (SELECT *, [listening, speaking, reading, writing] AS skills FROM load_wida)
WHERE overall IS NOT NULL
WINDOW years AS (PARTITION BY local_id ORDER BY school_year)
