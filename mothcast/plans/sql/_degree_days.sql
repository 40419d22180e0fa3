SELECT station_id, day, t_max, t_min,
  CASE WHEN t_max IS NULL OR t_min IS NULL THEN 0.0 ELSE greatest(0.0, CASE
    WHEN t_max > 34.4 AND t_min > 34.4 THEN 34.4 - 10.1
    WHEN t_max < 10.1 AND t_min < 10.1 THEN 0.0
    WHEN t_max <= 34.4 AND t_min < 10.1 THEN (t_max + t_min - 2 * 10.1) / 2
    WHEN t_max <= 34.4 AND t_min >= 10.1 THEN
      CASE WHEN t_max = t_min THEN t_max - 10.1 ELSE (t_max - 10.1) * (t_max - 10.1) / (2 * (t_max - t_min)) END
    WHEN t_max > 34.4 AND t_min < 10.1 THEN
      (t_max + t_min - 2 * 10.1 - (t_max - 34.4) * (t_max - 34.4) / (t_max - t_min)) / 2
    ELSE ((t_max - 10.1) * (t_max - 10.1) - (t_max - 34.4) * (t_max - 34.4)) / (2 * (t_max - t_min))
  END) END AS raw_dd
FROM ({weather_days})
