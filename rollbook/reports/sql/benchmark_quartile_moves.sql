-- uses: stored_benchmarks
SELECT school_year, spring.school_name,
       autumn.reading_composite_quartile AS from_quartile,
       spring.reading_composite_quartile AS to_quartile, count(*) AS students,
       avg(spring.reading_composite_score - autumn.reading_composite_score) AS mean_gain
FROM stored_benchmarks autumn JOIN stored_benchmarks spring USING (ssid, school_year)
WHERE autumn.benchmark_period = 'Beginning' AND spring.benchmark_period = 'End'
  AND from_quartile IS NOT NULL AND to_quartile IS NOT NULL
GROUP BY ALL
