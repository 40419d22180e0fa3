SELECT t.municipality_id, c.day, avg(c.moths) AS mean_moths, count(*) AS n_rows
FROM captures c JOIN traps t ON c.trap_id = t.trap_id
WHERE t.municipality_id IS NOT NULL
GROUP BY t.municipality_id, c.day
