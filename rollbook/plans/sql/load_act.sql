-- uses: read_crosswalk_files
WITH roster AS (
    SELECT row_id, @test_id{@text{act_id}} AS act_id, test_date,
           @int{school_org_number} AS school_org_number,
           @smallint{COLUMNS('^(.*_score)\z')} AS '\1',
           TRY_CAST(right(test_date, 4) AS INTEGER) AS calendar_year,
           list_position(
               ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                'september', 'october', 'november', 'december'],
               lower(regexp_extract(test_date, '^([A-Za-z]+) \d\d\d\d\z', 1))
           ) AS month
    FROM act_files
    WHERE file_name = (
        SELECT max(file_name) FROM act_files
        WHERE starts_with(file_name, 'act_') AND ends_with(file_name, '.csv')
    )
), dated AS (
    SELECT *, @label{calendar_year + if(month >= 7, 1, 0)} AS school_year,
           school_year || '/' || school_org_number AS cohort
    FROM roster WHERE act_id IS NOT NULL AND month IS NOT NULL
), ranked AS (
    SELECT act_id, test_date, ssid, school_year, school_org_number,
           COLUMNS('_score\z'),
           @rank{COLUMNS('^(.*)_score\z')} AS '\1_class_rank',
           @quartile{COLUMNS('^(.*)_score\z')}::SMALLINT AS '\1_quartile'
    FROM dated LEFT JOIN read_crosswalk_files USING (act_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY act_id, test_date)
)
SELECT act_id, test_date, ssid, school_year, school_org_number, composite_score,
       composite_class_rank, composite_quartile, english_score, english_class_rank,
       english_quartile, math_score, math_class_rank, math_quartile, reading_score,
       reading_class_rank, reading_quartile, science_score, science_class_rank, science_quartile,
       stem_score, stem_class_rank, stem_quartile
FROM ranked
