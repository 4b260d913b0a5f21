WITH keyed (table_name, file_name, id, second, third) AS (
    SELECT 'acadience_benchmarks', file_name, @bigint{ssid}, @text{school_year},
           @text{benchmark_period}
    FROM acadience_benchmarks
    UNION ALL
    SELECT 'rise_results', file_name, @bigint{ssid}, @smallint{grade}::VARCHAR, '' FROM rise_results
    UNION ALL
    SELECT 'aspire_plus_results', file_name, @bigint{local_id}, '', '' FROM aspire_plus_results
    UNION ALL
    SELECT 'toscrf_sheets', workbook_year || '/' || tab_name, @bigint{local_id}, '', ''
    FROM toscrf_sheets
), counted AS (
    SELECT *, count(*) AS times FROM keyed WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT table_name, file_name, count(*) AS key_count, count(*) FILTER (times > 1) AS repeated_keys,
       coalesce(sum(times) FILTER (times > 1), 0)::BIGINT AS rows_sharing_key,
       rows_sharing_key - repeated_keys AS surplus_rows
FROM counted GROUP BY table_name, file_name
