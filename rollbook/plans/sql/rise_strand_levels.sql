-- The rows that count, with a map from each strand's title to its level.
-- uses: first_rise_rows
WITH strands AS (
    SELECT row_id, heading[:-13] AS strand, first(cell ORDER BY place) AS label
    FROM (
        SELECT row_id, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS place
        FROM first_rise_rows
    )
    WHERE ends_with(heading, ' Performance')
    GROUP BY ALL
)
SELECT * FROM first_rise_rows LEFT JOIN (
    SELECT row_id, map_from_entries(list((strand, @level{label}))) AS level
    FROM strands GROUP BY ALL
) USING (row_id)
