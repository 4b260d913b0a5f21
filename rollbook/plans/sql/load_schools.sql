SELECT id AS school_id, first(name ORDER BY exported_at DESC, row_id) AS school_name
FROM (SELECT *, @int{school_id} AS id, @text{school_name} AS name FROM sis_students)
WHERE id IS NOT NULL AND @int{grade} IS DISTINCT FROM -1
GROUP BY id
