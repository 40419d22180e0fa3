WITH w AS ({weather_days}), p AS ({phenology_daily}),
r AS (SELECT p.station_id, p.day, p.generation, CAST(round_even(p.acc_dd * 10, 0) AS BIGINT) AS acc10,
        w.t_mean, w.radiation, w.rh_mean
      FROM p JOIN w ON p.station_id = w.station_id AND p.day = w.day),
frames AS (SELECT * FROM (VALUES ('7', 28, 7), ('28', 64, 29)) t(f, a, b)),
anch AS (
  SELECT r.station_id, r.day, frames.f,
    (SELECT x.generation FROM r x WHERE x.station_id = r.station_id AND x.day = r.day - frames.b) AS g
  FROM r, frames),
agg AS (
  SELECT anch.station_id, anch.day, anch.f,
    CASE WHEN count(x.day) > 0 THEN
      sum(CASE WHEN anch.g IS NULL OR x.generation = anch.g THEN x.acc10 ELSE 0 END) / (count(x.day) * 10.0) END AS acc_dd,
    avg(x.t_mean) AS t_mean, avg(x.radiation) AS radiation, avg(x.rh_mean) AS rh_mean
  FROM anch JOIN frames ON anch.f = frames.f
  LEFT JOIN r x ON x.station_id = anch.station_id AND x.day BETWEEN anch.day - frames.a AND anch.day - frames.b
  GROUP BY anch.station_id, anch.day, anch.f)
SELECT a7.station_id, a7.day,
  a7.acc_dd AS acc_dd_7, a7.t_mean AS t_mean_7, a7.radiation AS radiation_7, a7.rh_mean AS rh_mean_7,
  a28.acc_dd AS acc_dd_28, a28.t_mean AS t_mean_28, a28.radiation AS radiation_28, a28.rh_mean AS rh_mean_28
FROM agg a7 JOIN agg a28 ON a7.station_id = a28.station_id AND a7.day = a28.day AND a7.f = '7' AND a28.f = '28'
