SELECT DISTINCT t.municipality_id FROM traps t
WHERE t.municipality_id IS NOT NULL AND EXISTS (SELECT 1 FROM captures c WHERE c.trap_id = t.trap_id)
