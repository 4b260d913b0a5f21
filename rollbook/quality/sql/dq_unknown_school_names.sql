WITH names AS (
    SELECT school_name, count(file_name) AS benchmark_rows,
           count(*) - count(file_name) AS monitoring_rows
    FROM (FROM acadience_benchmarks UNION ALL BY NAME FROM acadience_monitoring)
    WHERE @strip{@text{school_name}} <> ''
    GROUP BY ALL
)
SELECT *, (SELECT min(canonical_name) FROM school_aliases
           WHERE lower(@strip{school_name})
                 IN (lower(@strip{alias_name}), lower(@strip{canonical_name}))) AS suggested_name
FROM names
WHERE school_name NOT IN (SELECT unnest([alias_name, canonical_name]) FROM school_aliases)
