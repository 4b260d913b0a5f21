-- uses: stored_benchmarks
WITH statuses AS (
    SELECT regexp_replace(name, '_status$', '') AS measure,
           if(measure IN ('bqd', 'nif', 'nnf', 'aqd', 'mnf', 'comp', 'ca', 'math_composite'),
              'math', 'reading') AS subject,
           school_year, benchmark_period, grade, school_name, status
    FROM stored_benchmarks UNPIVOT (status FOR name IN (COLUMNS('_status$')))
    WHERE regexp_full_match(status, '(Well Below|Below|At|Above) Benchmark')
)
SELECT subject, measure, school_year, benchmark_period, grade, school_name, count(*) AS assessed,
       count(*) FILTER (status = 'Well Below Benchmark') AS well_below,
       count(*) FILTER (status = 'Below Benchmark') AS below,
       count(*) FILTER (status = 'At Benchmark') AS at_benchmark,
       count(*) FILTER (status = 'Above Benchmark') AS above,
       (at_benchmark + above) / assessed AS at_or_above_share
FROM statuses
GROUP BY subject, measure, school_year, benchmark_period, grade, ROLLUP (school_name)
