-- Both benchmark facts after the history and then every export have been loaded.
-- uses: ranked_benchmark_batches
SELECT * EXCLUDE (cohort) FROM ranked_benchmark_batches
QUALIFY batch = max(batch) OVER (PARTITION BY ssid, school_year, benchmark_period)
