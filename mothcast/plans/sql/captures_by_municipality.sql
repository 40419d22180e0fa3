SELECT t.municipality_id, c.capture_id, c.trap_id, c.day, c.moths
FROM captures c JOIN traps t ON c.trap_id = t.trap_id
WHERE t.municipality_id IS NOT NULL
  AND c.day BETWEEN DATE '2019-01-01' AND (SELECT max(CAST(requested_at AS DATE)) FROM station_payloads) - 1
