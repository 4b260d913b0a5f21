-- uses: ranked_benchmark_batches
SELECT 'reading' AS subject, ssid, school_year, benchmark_period, school_name, grade,
       reading_composite_score AS composite_score, reading_composite_status AS composite_status,
       reading_composite_date AS composite_date, reading_composite_class_rank AS class_rank,
       reading_composite_quartile AS quartile
FROM ranked_benchmark_batches WHERE batch = ''
UNION ALL
SELECT 'math', ssid, school_year, benchmark_period, school_name, grade,
       math_composite_score, math_composite_status, math_composite_date,
       math_composite_class_rank, math_composite_quartile
FROM ranked_benchmark_batches WHERE batch = ''
