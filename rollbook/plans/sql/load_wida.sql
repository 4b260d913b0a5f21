WITH levels AS (
    SELECT row_id, local_id, @label{test_year} AS school_year, @number{score} AS level,
           regexp_extract(title, '^Proficiency Level - (\w+)\z', 1) AS skill
    FROM wida_scores
    WHERE short_title = 'WIDA ACCESS' AND local_id IS NOT NULL AND test_year IS NOT NULL
)
SELECT local_id, school_year,
       first(level ORDER BY row_id) FILTER (skill = 'Overall') AS overall,
       first(level ORDER BY row_id) FILTER (skill = 'Listening') AS listening,
       first(level ORDER BY row_id) FILTER (skill = 'Speaking') AS speaking,
       first(level ORDER BY row_id) FILTER (skill = 'Reading') AS reading,
       first(level ORDER BY row_id) FILTER (skill = 'Writing') AS writing,
       first(level ORDER BY row_id) FILTER (skill = 'Comprehension') AS comprehension,
       first(level ORDER BY row_id) FILTER (skill = 'Literacy') AS literacy,
       first(level ORDER BY row_id) FILTER (skill = 'Oral') AS oral
FROM levels
WHERE level IS NOT NULL AND skill IN (
    'Overall', 'Listening', 'Speaking', 'Reading', 'Writing', 'Comprehension', 'Literacy', 'Oral'
)
GROUP BY ALL
