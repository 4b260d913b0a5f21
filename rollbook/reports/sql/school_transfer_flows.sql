-- uses: backfill_enrollment
WITH neighbours AS (
    SELECT local_id, school_year, lag(school) OVER stays AS from_school, school AS to_school,
           entry_date - lag(exit_date) OVER stays AS gap
    FROM (SELECT *, @int{school_code} AS school FROM backfill_enrollment)
    WHERE local_id IS NOT NULL AND entry_date IS NOT NULL AND school IS NOT NULL
      AND is_part_time IS NOT TRUE
    WINDOW stays AS (
        PARTITION BY local_id, school_year ORDER BY entry_date, exit_date NULLS LAST, school
    )
)
SELECT school_year, from_school, to_school, count(*) AS moves,
       count(DISTINCT local_id) AS students, avg(gap) AS mean_gap_days
FROM neighbours WHERE from_school <> to_school
GROUP BY ALL
