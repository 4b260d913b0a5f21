-- uses: backfill_enrollment
SELECT local_id, school_code, school_year, count(*) AS spell_count,
       sum(membership)::DECIMAL(28, 6) AS membership,
       coalesce(sum(membership) >= 160, false) AS total_reaches_160,
       bool_or(enrolled_160_days) AS one_spell_reaches_160
FROM backfill_enrollment
WHERE local_id IS NOT NULL AND school_code IS NOT NULL
GROUP BY ALL
