-- uses: backfill_enrollment
WITH places AS (
    SELECT local_id, school_year, [@int{school_code}, grade] AS place
    FROM backfill_enrollment
    WHERE local_id IS NOT NULL AND entry_date IS NOT NULL AND list_count(place) = 2
      AND is_projected IS NOT TRUE AND is_part_time IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY local_id, school_year ORDER BY entry_date DESC, place
    ) = 1
), steps AS (
    SELECT now.*, earlier.place AS origin
    FROM places now LEFT JOIN places earlier
        ON earlier.local_id = now.local_id AND earlier.school_year = now.school_year - 1
), growth AS (
    SELECT place AS origin,
           count(*) FILTER (school_year = 2026) / count(*) FILTER (school_year < 2026) AS factor
    FROM places GROUP BY ALL
)
SELECT place[1] AS school_id, place[2]::SMALLINT AS grade,
       count(*) FILTER (school_year = 2026) AS enrolled,
       coalesce(sum(factor), 0) AS continuing,
       count(*) FILTER (origin IS NULL AND school_year > 2021) / 5 AS newcomers,
       continuing + newcomers AS projected
FROM steps LEFT JOIN growth USING (origin)
GROUP BY place
