-- Every batch of screenings, cleaned and ranked on its own. The history is the batch ''.
WITH typed AS (
    SELECT row_id, file_name, if(file_name LIKE 'export/%', file_name, '') AS batch,
           @bigint{ssid} AS ssid,
           @text{COLUMNS('^(school_year|benchmark_period|school_name|grade)\z')} AS '\1',
           @text{COLUMNS('^(.*_status|.*_pathway|lexile_reading)\z')} AS '\1',
           @number{COLUMNS('^(.*_score|.*_percentile)\z')} AS '\1',
           @date{COLUMNS('^(.*_date)\z')} AS '\1'
    FROM acadience_benchmarks
    WHERE file_name LIKE 'export/%' OR file_name LIKE 'history/%'
), firsts AS (
    SELECT * FROM typed
    WHERE ssid IS NOT NULL AND school_year IS NOT NULL AND benchmark_period IS NOT NULL
      AND @strip{school_name} <> ''
    QUALIFY row_number() OVER (
        PARTITION BY batch, ssid, school_year, benchmark_period ORDER BY file_name, row_id
    ) = 1
), named AS (
    SELECT firsts.* REPLACE (coalesce(canonical_name, school_name) AS school_name)
    FROM firsts LEFT JOIN school_aliases ON alias_name = school_name
), grouped AS (
    SELECT *, if(grade IS NULL, NULL, [batch, school_year, benchmark_period, school_name, grade])
              AS cohort
    FROM named
)
SELECT *,
       @rank{reading_composite_score} AS reading_composite_class_rank,
       @quartile{reading_composite_score}::INTEGER AS reading_composite_quartile,
       @rank{math_composite_score} AS math_composite_class_rank,
       @quartile{math_composite_score}::INTEGER AS math_composite_quartile
FROM grouped
