SELECT local_id, school_year, track_id, @bigint{ssid} AS ssid, aspire_student_id,
       school_code, school_abbrev, @smallint{grade} AS grade,
       entry_date::DATE AS entry_date, exit_date::DATE AS exit_date,
       entry_code, exit_code, student_status, is_part_time, residency_code,
       if(isnan(membership_multiplier), NULL, membership_multiplier) AS membership_multiplier,
       is_projected, day_count, membership,
       coalesce(membership >= 160, false) AS enrolled_160_days,
       row_student_year, row_student_track
FROM enrollment_spells
WHERE school_year BETWEEN 2021 AND 2026
