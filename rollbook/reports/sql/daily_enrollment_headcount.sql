-- uses: backfill_enrollment
WITH days AS (
    SELECT school_code, local_id, unnest(generate_series(
               greatest(entry_date, make_date(school_year - 1, 7, 1)),
               least(exit_date, make_date(school_year, 6, 30)),
               INTERVAL 1 DAY
           ))::DATE AS date
    FROM backfill_enrollment
    WHERE local_id IS NOT NULL AND school_code IS NOT NULL AND entry_date IS NOT NULL
      AND is_projected IS NOT TRUE
)
SELECT school_code, date, count(DISTINCT local_id) AS headcount FROM days GROUP BY ALL
