-- uses: stored_benchmarks
SELECT ssid, school_year, benchmark_period, school_name, grade, bqd_score, bqd_status,
       bqd_national_percentile, bqd_date, nif_score, nif_status, nif_national_percentile, nif_date,
       nnf_score, nnf_status, nnf_national_percentile, nnf_date, aqd_score, aqd_status,
       aqd_national_percentile, aqd_date, mnf_score, mnf_status, mnf_national_percentile, mnf_date,
       comp_score, comp_status, comp_national_percentile, comp_date, ca_score, ca_status,
       ca_national_percentile, ca_date, math_composite_score, math_composite_status,
       math_composite_pathway, math_composite_national_percentile, math_composite_date,
       math_composite_class_rank, math_composite_quartile
FROM stored_benchmarks
WHERE batch <> ''
