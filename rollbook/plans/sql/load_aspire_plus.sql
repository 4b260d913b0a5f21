WITH typed AS (
    SELECT row_id, @bigint{local_id} AS local_id, file_name[:-5] AS school_year,
           @bigint{ssid} AS ssid, @smallint{grade} AS grade, @int{school_number} AS school_number,
           @number{COLUMNS('^(.*_scale_score|.*_proficiency|.*_predicted_act.*)\z')} AS '\1'
    FROM aspire_plus_results
    WHERE ends_with(file_name, '.csv')
), firsts AS (
    SELECT *, school_year || '/' || school_number || '/' || grade AS cohort
    FROM typed WHERE local_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY local_id, school_year)
), ranked AS (
    SELECT * EXCLUDE (row_id, cohort),
           @rank{COLUMNS('^(.*)_scale_score\z')} AS '\1_class_rank',
           @quartile{COLUMNS('^(.*)_scale_score\z')}::SMALLINT AS '\1_quartile'
    FROM firsts
)
SELECT local_id, school_year, ssid, grade, school_number, composite_scale_score,
       composite_class_rank, composite_quartile, composite_predicted_act,
       composite_predicted_act_low, composite_predicted_act_high, ela_scale_score, ela_class_rank,
       ela_quartile, ela_proficiency, stem_scale_score, stem_class_rank, stem_quartile,
       stem_proficiency, english_scale_score, english_class_rank, english_quartile,
       english_proficiency, english_predicted_act, english_predicted_act_low,
       english_predicted_act_high, reading_scale_score, reading_class_rank, reading_quartile,
       reading_proficiency, reading_predicted_act, reading_predicted_act_low,
       reading_predicted_act_high, math_scale_score, math_class_rank, math_quartile,
       math_proficiency, math_predicted_act, math_predicted_act_low, math_predicted_act_high,
       science_scale_score, science_class_rank, science_quartile, science_proficiency,
       science_predicted_act, science_predicted_act_low, science_predicted_act_high
FROM ranked
