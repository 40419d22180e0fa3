SELECT t.trap_id, m.name || ' -  ' || t.name AS label, t.municipality_id
FROM traps t JOIN municipalities m ON t.municipality_id = m.municipality_id
ORDER BY encode(label), t.trap_id
