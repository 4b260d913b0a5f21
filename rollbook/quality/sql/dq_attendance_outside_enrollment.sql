-- uses: backfill_attendance, backfill_enrollment
SELECT day.local_id, date, school_id AS track_id, periods, absences,
       if(count(spell.local_id) = 0, 'not_enrolled', 'other_track') AS reason
FROM backfill_attendance day
LEFT JOIN backfill_enrollment spell
    ON spell.local_id = day.local_id
   AND date BETWEEN entry_date AND coalesce(exit_date, make_date(spell.school_year, 6, 30))
GROUP BY 1, 2, 3, 4, 5
HAVING count(spell.local_id) = 0
    OR school_id IS NOT NULL AND count(*) FILTER (spell.track_id = school_id) = 0
