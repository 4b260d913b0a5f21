-- uses: load_schools, load_students, load_homeroom, backfill_attendance, backfill_enrollment
-- uses: load_wida, load_aspire_plus, load_toscrf, load_acadience_monitoring, load_act
-- uses: load_rise_ela
WITH pointers (job, column_name, ids) AS (
    SELECT 'load_students', 'school_id', list(school_id::BIGINT) FROM load_students
    UNION ALL SELECT 'load_homeroom', 'school_id', list(school_id) FROM load_homeroom
    UNION ALL SELECT 'load_homeroom', 'local_id', list(local_id) FROM load_homeroom
    UNION ALL SELECT 'backfill_attendance', 'local_id', list(local_id) FROM backfill_attendance
    UNION ALL SELECT 'backfill_enrollment', 'local_id', list(local_id) FROM backfill_enrollment
    UNION ALL SELECT 'load_wida', 'local_id', list(local_id) FROM load_wida
    UNION ALL SELECT 'load_aspire_plus', 'local_id', list(local_id) FROM load_aspire_plus
    UNION ALL SELECT 'load_toscrf', 'local_id', list(local_id) FROM load_toscrf
    UNION ALL SELECT 'load_acadience_monitoring', 'ssid', list(ssid) FROM load_acadience_monitoring
    UNION ALL SELECT 'load_act', 'ssid', list(ssid) FROM load_act
    UNION ALL SELECT 'load_rise_ela', 'ssid', list(ssid) FROM load_rise_ela
), known (column_name, id, is_known) AS (
    SELECT 'school_id', school_id, true FROM load_schools
    UNION SELECT 'local_id', local_id, true FROM load_students
    UNION SELECT 'ssid', ssid, true FROM load_students
)
SELECT job, column_name, count(id) AS checked_rows,
       count(id) FILTER (is_known IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (is_known IS NULL) AS orphan_values
FROM (SELECT job, column_name, unnest(coalesce(ids, [NULL])) AS id FROM pointers)
LEFT JOIN known USING (column_name, id)
GROUP BY ALL
