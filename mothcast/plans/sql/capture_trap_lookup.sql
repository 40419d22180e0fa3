SELECT c.capture_id, c.trap_id, t.name AS trap_name, t.municipality_id
FROM captures c LEFT JOIN traps t ON c.trap_id = t.trap_id
