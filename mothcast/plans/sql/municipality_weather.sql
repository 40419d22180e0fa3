WITH w AS ({weather_days})
SELECT m.municipality_id, w.day, m.altitude, w.station_id, w.t_max, w.t_mean, w.t_min, w.rh_mean, w.rain,
  w.radiation, w.wind_mean
FROM w JOIN municipalities m ON m.station_id = w.station_id
