WITH l AS ({risk_labels}), p AS ({trap_pressure})
SELECT l.municipality_id, l.day, CAST(year(l.day) AS INTEGER) AS year,
  max(l.label) AS label, max(l.pressure) AS pressure, max(p.moths) AS moths
FROM l JOIN p ON l.capture_id = p.capture_id
GROUP BY l.municipality_id, l.day
