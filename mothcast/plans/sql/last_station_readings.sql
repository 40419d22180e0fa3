SELECT station_id, CAST(rank AS INTEGER) AS rank, day, t_max, t_mean, t_min, rh_mean, rain FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day DESC) AS rank FROM ({weather_days}))
WHERE rank <= 30
