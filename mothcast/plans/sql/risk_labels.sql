WITH p AS ({trap_pressure}),
f AS (SELECT p.*, CASE WHEN pressure > 2 THEN 1 ELSE 0 END AS flag FROM p)
SELECT capture_id, municipality_id, day, pressure,
  CAST(CASE WHEN lead(flag, 3) OVER (PARTITION BY municipality_id ORDER BY day, trap_id, capture_id) IS NULL THEN 0
       ELSE max(flag) OVER (PARTITION BY municipality_id ORDER BY day, trap_id, capture_id
                            ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) END AS INTEGER) AS label
FROM f
