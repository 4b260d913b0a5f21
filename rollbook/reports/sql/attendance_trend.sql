-- uses: backfill_attendance
WITH daily AS (
    SELECT school_id AS track_id, school_year, date, count(*) AS students,
           sum(periods)::BIGINT AS periods, sum(absences)::BIGINT AS absences
    FROM backfill_attendance WHERE school_id IS NOT NULL GROUP BY ALL
)
SELECT today.*, (today.periods - today.absences) / today.periods AS day_rate,
       sum(past.periods - past.absences) FILTER (past.date >= today.date - 13)
           / sum(past.periods) FILTER (past.date >= today.date - 13) AS trailing_rate,
       sum(past.periods - past.absences) / sum(past.periods) AS year_rate
FROM daily today JOIN daily past USING (track_id, school_year)
WHERE past.date <= today.date
GROUP BY ALL
