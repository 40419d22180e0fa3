SELECT c.capture_id, t.municipality_id, c.trap_id, c.day, coalesce(c.moths, 0) AS moths, year(c.day) AS yr
FROM captures c JOIN traps t ON c.trap_id = t.trap_id
WHERE t.municipality_id IS NOT NULL AND c.day IS NOT NULL
