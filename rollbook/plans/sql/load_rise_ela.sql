-- uses: rise_strand_levels
SELECT ssid, school_year, grade, school_name, scale_score, class_rank, quartile, performance,
    level['Language'] AS language_performance,
    level['Listening Comprehension'] AS listening_comprehension_performance,
    level['Reading Informational Text'] AS reading_informational_text_performance,
    level['Reading Literature'] AS reading_literature_performance
FROM rise_strand_levels WHERE subject = 'ela'
