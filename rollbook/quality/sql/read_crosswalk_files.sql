SELECT @test_id{id_act} AS act_id,
       first(state_id ORDER BY file_name, row_id) AS ssid, min(file_name) AS file_name,
       count(*) AS mapping_rows, count(DISTINCT state_id) AS distinct_ssids
FROM (SELECT *, @bigint{id_state_assign} AS state_id FROM act_files)
WHERE starts_with(file_name, 'crosswalk_') AND ends_with(file_name, '.csv')
  AND @text{id_act} IS NOT NULL AND @text{id_state_assign} IS NOT NULL
GROUP BY 1
