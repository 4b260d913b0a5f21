-- Each dated reading measure of each stored screening.
-- uses: stored_benchmarks
SELECT ssid, school_year, assessment_date, measure, score
FROM stored_benchmarks, LATERAL (VALUES
    ('FSF', fsf_date, fsf_score), ('LNF', lnf_date, lnf_score), ('PSF', psf_date, psf_score),
    ('NWF CLS', nwf_date, nwf_cls_score), ('NWF WWR', nwf_date, nwf_wwr_score),
    ('ORF WC', orf_date, orf_wc_score), ('ORF Accuracy', orf_date, orf_accuracy_score),
    ('Retell', orf_date, retell_score), ('Retell Quality', orf_date, retell_quality_score),
    ('Maze Adjusted', maze_date, maze_adjusted_score),
    ('Reading Composite', reading_composite_date, reading_composite_score)
) point (measure, assessment_date, score)
WHERE assessment_date IS NOT NULL
