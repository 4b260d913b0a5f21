-- uses: backfill_enrollment
SELECT * FROM backfill_enrollment WHERE school_year = 2026
