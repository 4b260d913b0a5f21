-- uses: backfill_enrollment, first_rise_rows
SELECT school_code, spell.school_year, due.subject, count(DISTINCT local_id) AS due_students,
       count(DISTINCT local_id) FILTER (scale_score IS NOT NULL) AS tested_students,
       tested_students / due_students AS participation
FROM backfill_enrollment spell
JOIN (VALUES ('ela', 3), ('math', 3), ('science', 4)) due (subject, first_grade)
    ON spell.grade BETWEEN first_grade AND 8
LEFT JOIN first_rise_rows test
    ON test.subject = due.subject AND test.ssid = spell.ssid
   AND test.school_year = @label{spell.school_year}
WHERE enrolled_160_days AND local_id IS NOT NULL AND school_code IS NOT NULL
GROUP BY 1, 2, 3
