-- uses: load_act
SELECT school_year, school_org_number, count(*) AS sittings,
       count(*) - count(ssid) AS unmatched_sittings,
       count(DISTINCT act_id) FILTER (ssid IS NULL) AS unmatched_ids,
       unmatched_sittings / sittings AS unmatched_share
FROM load_act GROUP BY school_year, school_org_number
