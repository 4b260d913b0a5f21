-- uses: view_students_accountability, first_rise_rows
WITH levels AS (
    SELECT student.*, subject, max(performance) AS level
    FROM view_students_accountability student
    JOIN first_rise_rows test
        ON test.ssid = student.ssid AND test.school_year = @label{student.school_year}
    WHERE enrolled_160_days AND performance IS NOT NULL
    GROUP BY ALL
), members AS (
    SELECT *, 'all' AS subgroup FROM levels
    UNION ALL SELECT *, 'iep' FROM levels WHERE has_iep
    UNION ALL SELECT *, 'ml' FROM levels WHERE is_ml
    UNION ALL SELECT *, 'race:' || race FROM levels WHERE race IS NOT NULL
)
SELECT school_id, school_year, subject, subgroup, count(*) AS tested,
       count(*) FILTER (level >= 3) AS proficient, proficient / tested AS proficient_share
FROM members
GROUP BY school_id, school_year, subject, subgroup
