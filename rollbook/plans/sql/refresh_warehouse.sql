-- The run log of a night on which every source delivers rows.
-- uses: nightly_rows
SELECT source, 'success' AS status, count(*) AS row_count, NULL::VARCHAR AS error_message
FROM nightly_rows
WHERE table_name NOT IN ('dim_schools', 'fact_acadience_math')
GROUP BY source
