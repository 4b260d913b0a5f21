-- uses: load_rise_ela, load_rise_math, load_rise_science
WITH results AS (
    SELECT 'ela' AS subject, * FROM load_rise_ela
    UNION ALL BY NAME SELECT 'math' AS subject, * FROM load_rise_math
    UNION ALL BY NAME SELECT 'science' AS subject, * FROM load_rise_science
), shares AS (
    SELECT subject, school_year, school_name, grade, name[:-13] AS strand, count(*) AS scored,
           count(*) FILTER (level = 1) AS below_standard, below_standard / scored AS below_share
    FROM (UNPIVOT results ON COLUMNS('_performance\z') INTO NAME name VALUE level)
    WHERE school_name IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT subject, school_year, school_name, grade,
       (row_number() OVER (
           PARTITION BY subject, school_year, school_name, grade ORDER BY below_share DESC, strand
       ))::INTEGER AS place,
       strand, scored, below_standard, below_share
FROM shares QUALIFY place <= 2
