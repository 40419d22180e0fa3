WITH w AS ({weather_days}),
v AS (SELECT station_id, day, t_max AS x, t_min AS n, t_max - t_min AS s FROM w)
SELECT station_id, day, round_even(CASE WHEN x IS NULL OR n IS NULL THEN 0.0 ELSE greatest(0.0, CASE
    WHEN x > 34.4 AND n > 34.4 THEN 34.4 - 10.1
    WHEN x < 10.1 AND n < 10.1 THEN 0.0
    WHEN x <= 34.4 AND n < 10.1 THEN
      CASE WHEN s = 0 THEN (x + n - 2 * 10.1) / 2 ELSE (x - 10.1) * (x - 10.1) / (2 * s) END
    WHEN x <= 34.4 AND n >= 10.1 THEN (x + n - 2 * 10.1) / 2
    WHEN x > 34.4 AND n < 10.1 THEN
      CASE WHEN s = 0 THEN (x + n - 2 * 10.1) / 2 ELSE ((x - 10.1) * (x - 10.1) - (x - 34.4) * (x - 34.4)) / (2 * s) END
    ELSE CASE WHEN s = 0 THEN (x + n - 2 * 10.1) / 2 ELSE (x + n - 2 * 10.1 - (x - 34.4) * (x - 34.4) / s) / 2 END
  END) END * 10, 0) / 10 AS dd
FROM v
