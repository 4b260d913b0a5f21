-- uses: backfill_enrollment
WITH spells AS MATERIALIZED (
    SELECT row_number() OVER () AS spell, local_id, school_year, entry_date AS begins,
           coalesce(exit_date, make_date(school_year, 6, 30)) AS ends
    FROM backfill_enrollment
    WHERE local_id IS NOT NULL AND is_part_time IS NOT TRUE AND begins <= ends
), shared_days AS (
    SELECT local_id, school_year, (a.spell, b.spell) AS pair, unnest(generate_series(
               greatest(a.begins, b.begins), least(a.ends, b.ends), INTERVAL 1 DAY
           ))::DATE AS day
    FROM spells a JOIN spells b USING (local_id, school_year)
    WHERE a.spell < b.spell
)
SELECT local_id, school_year, spell_count, count(DISTINCT pair) AS overlapping_pairs,
       count(DISTINCT day) AS overlap_days, min(day) AS first_overlap
FROM shared_days
JOIN (SELECT local_id, school_year, count(*) AS spell_count FROM spells GROUP BY ALL)
    USING (local_id, school_year)
GROUP BY ALL
