-- uses: students_per_export
WITH exports AS (
    SELECT DISTINCT exported_at FROM sis_students
), listed AS (
    SELECT exported_at, local_id, row(*COLUMNS(* EXCLUDE (exported_at))) AS content
    FROM students_per_export
), stored AS (
    SELECT exports.exported_at, local_id, arg_max(content, listed.exported_at) AS content
    FROM exports JOIN listed ON listed.exported_at < exports.exported_at
    GROUP BY ALL
), effects AS (
    SELECT exported_at,
           CASE WHEN stored.local_id IS NULL THEN 'inserted'
                WHEN listed.local_id IS NULL THEN 'not_listed'
                WHEN stored.content IS DISTINCT FROM listed.content THEN 'changed'
                ELSE 'unchanged' END AS effect
    FROM stored FULL JOIN listed USING (exported_at, local_id)
)
SELECT exported_at, count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'changed') AS changed,
       count(*) FILTER (effect = 'unchanged') AS unchanged,
       count(*) FILTER (effect = 'not_listed') AS not_listed, count(effect) AS stored_after
FROM exports LEFT JOIN effects USING (exported_at)
GROUP BY ALL
