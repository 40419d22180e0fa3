WITH w AS ({weather_days})
SELECT station_id, day,
  coalesce(avg(t_min) OVER f, 0) AS t_min_7, coalesce(avg(t_max) OVER f, 0) AS t_max_7,
  coalesce(avg(t_mean) OVER f, 0) AS t_mean_7, coalesce(avg(rh_mean) OVER f, 0) AS rh_mean_7,
  coalesce(avg(radiation) OVER f, 0) AS radiation_7, coalesce(avg(wind_mean) OVER f, 0) AS wind_mean_7
FROM w WINDOW f AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
