-- uses: november_batch
SELECT * FROM flights WHERE (year = 2024 AND month = 11) IS NOT TRUE
UNION ALL
SELECT * FROM november_batch
