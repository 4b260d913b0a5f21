WITH tested AS (
    SELECT row_id, @bigint{local_id} AS local_id, workbook_year AS school_year,
           tab_name AS assessment_window, school_name, grade, form, test_date,
           @number{raw_score} AS raw_score, age, age_equivalent, grade_equivalent,
           @number{percentile_rank} AS percentile_rank, @number{index_score} AS index_score,
           descriptive_term,
           if(school_name || grade IS NULL, NULL, [workbook_year, tab_name, school_name, grade])
               AS cohort
    FROM toscrf_sheets
    WHERE workbook_year IN ('24-25', '25-26') AND tab_name IN ('BOY', 'MOY', 'EOY')
      AND descriptive_term <> ''
), firsts AS (
    SELECT * FROM tested WHERE local_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY local_id, school_year, assessment_window)
)
SELECT * EXCLUDE (row_id, cohort),
       @rank{index_score} AS class_rank, @quartile{index_score}::SMALLINT AS quartile
FROM firsts
