-- uses: legs
SELECT carrier_code, coalesce(carrier_name, carrier_code) AS carrier_name
FROM (SELECT DISTINCT carrier_code FROM legs)
LEFT JOIN carrier_names USING (carrier_code)
