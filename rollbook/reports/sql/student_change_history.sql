-- uses: students_per_export
WITH versions AS (
    SELECT * FROM students_per_export
    WINDOW exports AS (PARTITION BY local_id ORDER BY exported_at)
    QUALIFY is_active IS DISTINCT FROM lag(is_active) OVER exports
         OR school_id IS DISTINCT FROM lag(school_id) OVER exports
         OR grade IS DISTINCT FROM lag(grade) OVER exports
         OR iep_disability IS DISTINCT FROM lag(iep_disability) OVER exports
         OR ell IS DISTINCT FROM lag(ell) OVER exports
)
SELECT local_id, (row_number() OVER exports)::INTEGER AS version_no, exported_at AS valid_from,
       lead(exported_at) OVER exports AS valid_to, school_id, grade, is_active, iep_disability, ell
FROM versions
WINDOW exports AS (PARTITION BY local_id ORDER BY exported_at)
