WITH mw AS ({municipality_weather}), d AS ({worst_trap_per_day}),
j AS (
  SELECT mw.municipality_id, mw.day, d.day AS capture_day, d.label, d.pressure, d.moths
  FROM mw ASOF LEFT JOIN d ON mw.municipality_id = d.municipality_id AND mw.day >= d.day)
SELECT municipality_id, day,
  CASE WHEN date_diff('day', capture_day, day) <= 7 THEN capture_day END AS capture_day,
  CASE WHEN date_diff('day', capture_day, day) <= 7 THEN label END AS label,
  CASE WHEN date_diff('day', capture_day, day) <= 7 THEN pressure END AS pressure,
  CASE WHEN date_diff('day', capture_day, day) <= 7 THEN moths END AS moths
FROM j
