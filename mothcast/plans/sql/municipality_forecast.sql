SELECT f.municipality_id, m.name, f.day, f.t_max, f.t_mean, f.t_min, f.rh_max, f.rh_mean, f.rh_min, f.rain_prob,
  f.wind_mean
FROM forecasts f LEFT JOIN municipalities m ON f.municipality_id = m.municipality_id
