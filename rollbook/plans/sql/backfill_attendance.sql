SELECT suniq AS local_id, ddate::DATE AS date, max(school_year) AS school_year,
       max(trkuniq) AS school_id, TRY_CAST(max(termnum) AS SMALLINT) AS term,
       count(*)::INTEGER AS periods,
       (count(*) FILTER (inclass = 0))::INTEGER AS absences,
       (count(*) FILTER (excused_absence_flag))::INTEGER AS excused_absences,
       (count(*) FILTER (unexcused_absence_flag))::INTEGER AS unexcused_absences,
       (count(*) FILTER (istardy))::INTEGER AS tardies
FROM attendance_periods
WHERE school_year BETWEEN 2021 AND 2026 AND suniq IS NOT NULL AND ddate IS NOT NULL
GROUP BY 1, 2
