-- uses: attendance_tallies
SELECT local_id, date, school_year, school_id, TRY_CAST(term AS SMALLINT) AS term, periods, absences,
       coalesce(excused_absences, 0) AS excused_absences,
       coalesce(unexcused_absences, 0) AS unexcused_absences, coalesce(tardies, 0) AS tardies,
       if(school_year = min(school_year) OVER same_day, 'stored', 'quarantined') AS status,
       min(school_year) OVER same_day AS stored_year
FROM attendance_tallies
WHERE local_id IS NOT NULL AND date IS NOT NULL
WINDOW same_day AS (PARTITION BY local_id, date)
