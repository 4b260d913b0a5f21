SELECT suniq AS local_id, ddate::DATE AS date, max(school_year) AS school_year,
       count(*)::INTEGER AS periods,
       list_where(
           ['term', 'school_id', 'excused_absences', 'unexcused_absences', 'tardies'],
           [max(termnum) IS NULL, max(trkuniq) IS NULL, max(excused_absence_flag) IS NULL,
            max(unexcused_absence_flag) IS NULL, max(istardy) IS NULL]
       ) AS null_columns
FROM attendance_periods
WHERE school_year BETWEEN 2021 AND 2026 AND suniq IS NOT NULL AND ddate IS NOT NULL
GROUP BY 1, 2
HAVING len(null_columns) > 0
