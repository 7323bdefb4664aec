SELECT * REPLACE (upper(trim(iata_code, ' ')) AS iata_code) FROM airports
