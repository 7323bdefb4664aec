(SELECT DISTINCT ON (iata_code) * EXCLUDE (list_pos), true AS is_hub
 FROM hub_list ORDER BY iata_code, list_pos DESC)
UNION ALL
SELECT * FROM airports ANTI JOIN hub_list USING (iata_code)
