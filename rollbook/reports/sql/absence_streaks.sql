-- uses: backfill_attendance
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY local_id, school_year ORDER BY date) AS day_no,
           max(date) OVER (PARTITION BY local_id, school_year) AS final_day
    FROM backfill_attendance
), missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY local_id, school_year ORDER BY date) AS run
    FROM numbered WHERE absences = periods
)
SELECT local_id, school_year, min(date) AS first_date, max(date) AS last_date,
       count(*) AS days_missed, count(*) FILTER (unexcused_absences > 0) AS unexcused_days,
       max(date) = max(final_day) AS is_open
FROM missed
GROUP BY local_id, school_year, run
HAVING count(*) >= 3
