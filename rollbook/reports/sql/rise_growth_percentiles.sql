-- uses: first_rise_rows
WITH followed AS (
    SELECT later.row_id, subject, later.school_year, later.grade, later.school_name,
           later.scale_score, floor(earlier.scale_score / 10) AS band
    FROM first_rise_rows later JOIN first_rise_rows earlier USING (subject, ssid)
    WHERE subject <> 'writing' AND later.grade = earlier.grade + 1
      AND later.school_year[:2] = earlier.school_year[-2:]
      AND later.scale_score IS NOT NULL AND earlier.scale_score IS NOT NULL
), percentiles AS (
    SELECT student.row_id, subject, school_year, student.school_name,
           50 + 50 * avg(sign(student.scale_score - peer.scale_score)) AS percentile
    FROM followed student JOIN followed peer USING (subject, school_year, grade, band)
    GROUP BY ALL
)
SELECT subject, school_year, school_name, count(*) AS students,
       avg(percentile) AS mean_growth_percentile
FROM percentiles WHERE school_name IS NOT NULL
GROUP BY ALL
