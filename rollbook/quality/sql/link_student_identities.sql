WITH RECURSIVE links (a, b) AS (
    SELECT 'local:' || local_id, 'ssid:' || @bigint{ssid} FROM sis_students
    UNION SELECT 'local:' || local_id, 'ssid:' || @bigint{ssid} FROM enrollment_spells
    UNION SELECT 'act:' || @test_id{@text{id_act}}, 'ssid:' || @bigint{id_state_assign}
          FROM act_files WHERE starts_with(file_name, 'crosswalk_') AND ends_with(file_name, '.csv')
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reachable (id, other) AS (
    SELECT a, a FROM both_ways WHERE a IS NOT NULL
    UNION
    SELECT id, b FROM reachable JOIN both_ways ON a = other WHERE b IS NOT NULL
)
SELECT split_part(id, ':', 1) AS id_kind, id[strpos(id, ':') + 1:] AS id_value,
       min(other) AS group_id, count(*) AS group_size,
       count(DISTINCT split_part(other, ':', 1)) < count(*) AS is_conflict
FROM reachable GROUP BY id
