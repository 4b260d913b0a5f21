-- The marks of each year, student and day, before any cleaning.
SELECT suniq AS local_id, ddate::DATE AS date, school_year,
       max(termnum) AS term, max(trkuniq) AS school_id, count(*)::INTEGER AS periods,
       (count(*) FILTER (inclass = 0))::INTEGER AS absences,
       sum(excused_absence_flag::INTEGER)::INTEGER AS excused_absences,
       sum(unexcused_absence_flag::INTEGER)::INTEGER AS unexcused_absences,
       sum(istardy::INTEGER)::INTEGER AS tardies
FROM attendance_periods
WHERE school_year BETWEEN 2021 AND 2026
GROUP BY ALL
