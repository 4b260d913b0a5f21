-- uses: load_students
WITH unidentified AS (
    SELECT row_id, @date{birthday} AS born,
           nullif(lower(@strip{last_name}), '') AS surname,
           nullif(lower(@strip{first_name}), '') AS given
    FROM toscrf_sheets WHERE descriptive_term <> '' AND @bigint{local_id} IS NULL
)
SELECT row_id, count(local_id) AS candidates,
       if(count(local_id) = 1, max(local_id), NULL) AS matched_local_id
FROM unidentified LEFT JOIN load_students
    ON date_of_birth = born
   AND surname IN (lower(@strip{legal_last}), lower(display_last))
   AND given IN (lower(@strip{legal_first}), lower(display_first))
GROUP BY ALL
