-- uses: load_students, backfill_enrollment
SELECT student.local_id, student.ssid, display_last, display_first, student.grade, school_id, race,
       coalesce(regexp_matches(iep_disability, '[^ ]'), false) AS has_iep,
       coalesce(regexp_matches(ell, '[^ ]'), false) AS is_ml,
       school_year, coalesce(sum(membership) >= 160, false) AS enrolled_160_days
FROM load_students student
LEFT JOIN backfill_enrollment spell
    ON spell.local_id = student.local_id AND school_code = school_id::VARCHAR
WHERE is_active
GROUP BY ALL
