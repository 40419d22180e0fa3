WITH w AS ({weather_days}), last AS (SELECT station_id, max(day) AS day FROM w GROUP BY station_id)
SELECT w.station_id, s.name, s.altitude, w.day, w.t_max, w.t_mean, w.t_min, w.soil_max, w.soil_mean, w.soil_min,
  w.rh_max, w.rh_mean, w.rh_min, w.rain, w.radiation, w.wind_max, w.wind_mean
FROM w JOIN last ON w.station_id = last.station_id AND w.day = last.day
LEFT JOIN stations s ON s.station_id = w.station_id
