WITH d AS ({worst_trap_per_day})
SELECT municipality_id, day,
  moths AS lag_1,
  coalesce(lag(moths, 1) OVER w, 0) AS lag_2,
  coalesce(lag(moths, 2) OVER w, 0) AS lag_3,
  coalesce(lag(moths, 3) OVER w, 0) AS lag_4,
  coalesce(lag(moths, 4) OVER w, 0) AS lag_5,
  coalesce(lag(moths, 5) OVER w, 0) AS lag_6
FROM d
WINDOW w AS (PARTITION BY municipality_id ORDER BY day)
