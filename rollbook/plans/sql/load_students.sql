-- uses: students_per_export
SELECT local_id, ssid, ferpa_opt_out, preferred_first, preferred_last, legal_first, legal_last,
       display_first, display_last, gender, date_of_birth, grade, ethnicity, race, home_city,
       school_id, entry_date, exit_date, exit_code, is_active, economically_disadvantaged,
       iep_disability, tribal_affiliation, yic, ell, homeless, migrant, email, contact1_last,
       contact1_first, contact1_email
FROM students_per_export
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY local_id)
