-- uses: load_students, backfill_enrollment, backfill_attendance, load_wida, load_aspire_plus
-- uses: first_rise_rows, load_act
WITH years AS (
    SELECT local_id, school_year, student.ssid, @label{school_year} AS label,
           sum(membership)::DECIMAL(28, 6) AS membership
    FROM load_students student JOIN backfill_enrollment USING (local_id)
    GROUP BY ALL
)
SELECT local_id, school_year, ssid, membership, periods, absences,
       (SELECT overall FROM load_wida t
        WHERE t.local_id = years.local_id AND t.school_year = label) AS wida_overall,
       (SELECT composite_scale_score FROM load_aspire_plus t
        WHERE t.local_id = years.local_id AND t.school_year = label) AS aspire_composite,
       (SELECT max(scale_score) FROM first_rise_rows t
        WHERE subject = 'ela' AND t.ssid = years.ssid AND t.school_year = label) AS rise_ela_score,
       (SELECT max(scale_score) FROM first_rise_rows t
        WHERE subject = 'math' AND t.ssid = years.ssid AND t.school_year = label)
           AS rise_math_score,
       (SELECT max(composite_score) FROM load_act t
        WHERE t.ssid = years.ssid AND t.school_year = label) AS act_composite
FROM years LEFT JOIN (
    SELECT local_id, school_year, sum(periods)::BIGINT AS periods, sum(absences)::BIGINT AS absences
    FROM backfill_attendance GROUP BY ALL
) USING (local_id, school_year)
