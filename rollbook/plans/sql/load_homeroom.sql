SELECT local_id, 2026 AS school_year, @bigint{ssid} AS ssid, @int{school_id} AS school_id,
       school_abbrev, homeroom_course,
       teacher_last_name || ', ' || teacher_first_name AS homeroom_teacher
FROM homeroom_assignments
WHERE local_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY local_id) = 1
