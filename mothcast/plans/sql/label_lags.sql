WITH d AS ({worst_trap_per_day}),
g AS (
  SELECT municipality_id, day, year,
    lag(label, 5) OVER w AS l5, lag(year, 4) OVER w AS y4,
    lag(label, 8) OVER w AS l8, lag(year, 7) OVER w AS y7
  FROM d WINDOW w AS (PARTITION BY municipality_id ORDER BY day))
SELECT municipality_id, day,
  CAST(CASE WHEN y4 IS NOT NULL AND y4 = year AND l5 IS NOT NULL THEN l5 ELSE 0 END AS INTEGER) AS label_5,
  CAST(CASE WHEN y7 IS NOT NULL AND y7 = year AND l8 IS NOT NULL THEN l8 ELSE 0 END AS INTEGER) AS label_8
FROM g
