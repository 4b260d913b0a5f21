-- The row that counts for each subject, student, year and grade, with its overall figures.
WITH located AS (
    SELECT row_id, file_name, cells, split_part(file_name, '/', 1) AS school_year,
           regexp_extract(file_name, '/([a-z]+)', 1) AS subject,
           @bigint{ssid} AS ssid, @smallint{grade} AS grade, @text{school_name} AS school_name
    FROM rise_results
    WHERE regexp_full_match(file_name, '[^/]+/(ela[3-8]|math[3-8]|science[4-8]|writing[58])\.csv')
), firsts AS (
    SELECT *, subject || school_year || '/' || grade || '/' || school_name AS cohort,
           'Summative: ' || if(subject = 'ela', 'ELA', upper(subject[1]) || subject[2:])
               || ' Grade ' || file_name[-5] AS title
    FROM located WHERE ssid IS NOT NULL AND grade IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subject, ssid, school_year, grade ORDER BY file_name, row_id
    ) = 1
), scored AS (
    SELECT *, @number{@cell{title || ' Scale Score'}} AS scale_score,
           @level{@cell{title || ' Performance'}} AS performance
    FROM firsts
)
SELECT *, @rank{scale_score} AS class_rank, @quartile{scale_score}::SMALLINT AS quartile
FROM scored
