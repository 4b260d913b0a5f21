-- uses: stored_benchmarks
WITH stored AS (
    SELECT ssid, school_year, benchmark_period, reading_composite_score AS score,
           reading_composite_class_rank AS stored_rank,
           reading_composite_quartile AS stored_quartile,
           if(grade IS NULL, NULL, [school_year, benchmark_period, school_name, grade]) AS cohort
    FROM stored_benchmarks
)
SELECT * EXCLUDE (cohort), @rank{score} AS class_rank, @pct_rank{score} AS pct_rank,
       @quartile{score}::INTEGER AS quartile,
       class_rank IS DISTINCT FROM stored_rank OR quartile IS DISTINCT FROM stored_quartile
           AS is_stale
FROM stored
