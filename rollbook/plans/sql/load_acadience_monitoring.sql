WITH typed AS (
    SELECT row_id, @bigint{ssid} AS ssid, @date{assessment_date} AS assessment_date,
           @text{COLUMNS('^(school_year|measure|school_name|grade|subject)\z')} AS '\1',
           @number{monitor_level} AS level, @number{score} AS points
    FROM acadience_monitoring
), days AS (
    SELECT ssid, school_year, assessment_date, measure,
           coalesce(canonical_name, school_name) AS school_name, grade, subject,
           first(level ORDER BY row_id) FILTER (level IS NOT NULL) AS monitor_level,
           TRY_CAST(round_even(median(points), 0) AS INTEGER) AS score
    FROM typed LEFT JOIN school_aliases ON alias_name = school_name
    WHERE ssid IS NOT NULL AND school_year IS NOT NULL AND assessment_date IS NOT NULL
      AND measure IS NOT NULL AND @strip{typed.school_name} <> ''
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * FROM days
QUALIFY count(*) OVER (PARTITION BY ssid, school_year, assessment_date, measure) = 1
