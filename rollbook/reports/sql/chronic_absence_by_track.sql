-- uses: backfill_attendance
WITH students AS (
    SELECT school_year, school_id AS track_id, sum(periods) AS periods, sum(absences) AS absences
    FROM backfill_attendance WHERE school_id IS NOT NULL
    GROUP BY school_year, local_id, ROLLUP (school_id)
)
SELECT school_year, track_id, count(*) AS students,
       count(*) FILTER (absences * 10 >= periods) AS chronic_students,
       chronic_students / count(*) AS chronic_share, sum(absences) / sum(periods) AS absence_rate
FROM students
GROUP BY school_year, track_id
