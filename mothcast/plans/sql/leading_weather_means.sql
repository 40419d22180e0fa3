WITH w AS ({weather_days}),
x AS (SELECT station_id, day, lead(day, 6) OVER (PARTITION BY station_id ORDER BY day) AS d6,
  avg(t_min) OVER f AS a1, avg(t_max) OVER f AS a2, avg(t_mean) OVER f AS a3, avg(rh_mean) OVER f AS a4,
  avg(radiation) OVER f AS a5, avg(wind_mean) OVER f AS a6
  FROM w WINDOW f AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING))
SELECT station_id, day,
  CASE WHEN d6 IS NULL THEN 0 ELSE coalesce(a1, 0) END AS t_min_p,
  CASE WHEN d6 IS NULL THEN 0 ELSE coalesce(a2, 0) END AS t_max_p,
  CASE WHEN d6 IS NULL THEN 0 ELSE coalesce(a3, 0) END AS t_mean_p,
  CASE WHEN d6 IS NULL THEN 0 ELSE coalesce(a4, 0) END AS rh_mean_p,
  CASE WHEN d6 IS NULL THEN 0 ELSE coalesce(a5, 0) END AS radiation_p,
  CASE WHEN d6 IS NULL THEN 0 ELSE coalesce(a6, 0) END AS wind_mean_p
FROM x
