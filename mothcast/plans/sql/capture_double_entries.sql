SELECT trap_id, day, moths, count(*) AS n_entries, min(capture_id) AS first_id, max(capture_id) AS last_id
FROM captures WHERE day IS NOT NULL AND moths IS NOT NULL
GROUP BY trap_id, day, moths HAVING count(*) > 1
