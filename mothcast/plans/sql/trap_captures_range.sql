SELECT * FROM captures
WHERE day BETWEEN DATE '2024-05-01' AND (SELECT max(CAST(requested_at AS DATE)) FROM station_payloads) - 1
