-- Each student as each export has it.
WITH typed AS (
    SELECT row_id, exported_at, local_id, @bigint{ssid} AS ssid,
           @int{grade} AS grade, @int{school_id} AS school_id, @number{homeless} AS homeless,
           @date{COLUMNS('^(date_of_birth|entry_date|exit_date)\z')} AS '\1',
           @text{COLUMNS('^(preferred_.*|legal_.*|contact1_.*|email|home_city)\z')} AS '\1',
           @text{COLUMNS('^(ferpa_opt_out|gender|ethnicity|race|exit_code|migrant)\z')} AS '\1',
           @text{COLUMNS('^(economically_.*|iep_disability|tribal_.*|yic|ell)\z')} AS '\1'
    FROM sis_students
)
SELECT * EXCLUDE (row_id),
       coalesce(nullif(@strip{preferred_first}, ''), @strip{legal_first}) AS display_first,
       coalesce(nullif(@strip{preferred_last}, ''), @strip{legal_last}) AS display_last,
       exit_code IS NULL AS is_active
FROM typed
WHERE grade IS DISTINCT FROM -1 AND local_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exported_at, local_id ORDER BY school_id NULLS LAST, row_id
) = 1
