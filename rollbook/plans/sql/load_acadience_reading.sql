-- uses: stored_benchmarks
SELECT ssid, school_year, benchmark_period, school_name, grade, fsf_score, fsf_status,
       fsf_national_percentile, fsf_date, lnf_score, lnf_national_percentile, lnf_date, psf_score,
       psf_status, psf_national_percentile, psf_date, nwf_cls_score, nwf_cls_status,
       nwf_cls_national_percentile, nwf_wwr_score, nwf_wwr_status, nwf_wwr_national_percentile,
       nwf_date, orf_wc_score, orf_wc_status, orf_wc_national_percentile, orf_accuracy_score,
       orf_accuracy_status, orf_accuracy_national_percentile, orf_date, retell_score, retell_status,
       retell_national_percentile, retell_quality_score, retell_quality_status, maze_adjusted_score,
       maze_status, maze_national_percentile, maze_date, reading_composite_score,
       reading_composite_status, reading_composite_pathway, reading_composite_national_percentile,
       reading_composite_date, reading_composite_class_rank, reading_composite_quartile,
       lexile_reading
FROM stored_benchmarks
WHERE batch <> ''
