SELECT municipality_id, avg(t_min) AS t_min_p, avg(t_max) AS t_max_p, avg(t_mean) AS t_mean_p,
  avg(rh_mean) AS rh_mean_p, avg(wind_mean) AS wind_mean_p
FROM forecasts GROUP BY municipality_id
