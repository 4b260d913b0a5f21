WITH cells AS (
    FROM acadience_benchmarks UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS('^ssid\z|_score\z|_national_percentile\z|_date\z'))
    )
), classified AS (
    SELECT file_name, column_name, cell, count(*) AS times,
           CASE WHEN @text{cell} IS NULL THEN NULL
                WHEN column_name = 'ssid' THEN @bigint{cell} IS NOT NULL
                WHEN ends_with(column_name, '_date') THEN @date{cell} IS NOT NULL
                ELSE @number{cell} IS NOT NULL END AS readable
    FROM cells GROUP BY ALL
)
SELECT file_name, column_name,
       coalesce(sum(times) FILTER (readable IS NULL), 0)::BIGINT AS missing_cells,
       coalesce(sum(times) FILTER (readable), 0)::BIGINT AS readable_cells,
       coalesce(sum(times) FILTER (NOT readable), 0)::BIGINT AS unreadable_cells,
       first(cell ORDER BY times DESC, cell) FILTER (NOT readable) AS top_unreadable
FROM classified GROUP BY ALL
