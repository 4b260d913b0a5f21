SELECT exported_at, local_id, count(*) AS row_count,
       list_sort(list_distinct(list(school))) AS school_ids,
       first(school ORDER BY school NULLS LAST, row_id) AS kept_school_id,
       first(row_id ORDER BY school NULLS LAST, row_id) AS kept_row_id
FROM (SELECT *, @int{school_id} AS school FROM sis_students)
WHERE local_id IS NOT NULL AND @int{grade} IS DISTINCT FROM -1
GROUP BY ALL HAVING count(*) > 1
