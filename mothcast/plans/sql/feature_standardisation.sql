WITH w AS (SELECT DISTINCT * FROM weather WHERE day = DATE '2024-07-01'),
s AS (SELECT avg(t_max) m1, stddev_pop(t_max) s1, avg(t_mean) m2, stddev_pop(t_mean) s2, avg(t_min) m3,
        stddev_pop(t_min) s3, avg(rh_mean) m4, stddev_pop(rh_mean) s4, avg(radiation) m5, stddev_pop(radiation) s5,
        avg(wind_mean) m6, stddev_pop(wind_mean) s6 FROM w)
SELECT station_id,
  CASE WHEN t_max IS NULL THEN NULL WHEN s1 = 0 OR s1 IS NULL THEN 0.0 ELSE (t_max - m1) / s1 END AS z_t_max,
  CASE WHEN t_mean IS NULL THEN NULL WHEN s2 = 0 OR s2 IS NULL THEN 0.0 ELSE (t_mean - m2) / s2 END AS z_t_mean,
  CASE WHEN t_min IS NULL THEN NULL WHEN s3 = 0 OR s3 IS NULL THEN 0.0 ELSE (t_min - m3) / s3 END AS z_t_min,
  CASE WHEN rh_mean IS NULL THEN NULL WHEN s4 = 0 OR s4 IS NULL THEN 0.0 ELSE (rh_mean - m4) / s4 END AS z_rh_mean,
  CASE WHEN radiation IS NULL THEN NULL WHEN s5 = 0 OR s5 IS NULL THEN 0.0 ELSE (radiation - m5) / s5 END AS z_radiation,
  CASE WHEN wind_mean IS NULL THEN NULL WHEN s6 = 0 OR s6 IS NULL THEN 0.0 ELSE (wind_mean - m6) / s6 END AS z_wind_mean
FROM w, s
