WITH w AS ({weather_days}), last AS (SELECT station_id, max(day) AS last_day FROM w GROUP BY station_id),
s AS (
  SELECT w.station_id, last.last_day,
    sum(CAST(round(w.t_mean * 100) AS BIGINT)) AS t100, count(w.t_mean) AS nt,
    sum(CAST(round(w.rh_mean * 100) AS BIGINT)) AS h100, count(w.rh_mean) AS nh,
    sum(CAST(round(w.wind_mean * 100) AS BIGINT)) AS v100, count(w.wind_mean) AS nv,
    sum(CAST(round(w.rain * 100) AS BIGINT)) AS r100
  FROM w JOIN last ON w.station_id = last.station_id
  WHERE w.day > last.last_day - 22 AND w.day <= last.last_day
  GROUP BY w.station_id, last.last_day)
SELECT m.municipality_id, s.station_id, s.last_day,
  CASE WHEN nt > 0 THEN (t100 - 1000 * nt) / 100.0 END AS heat_sum,
  CASE WHEN nt > 0 THEN round_even(t100 / nt, 0) / 100 END AS t_mean,
  CASE WHEN nh > 0 THEN round_even(h100 / nh, 0) / 100 END AS rh_mean,
  CASE WHEN nv > 0 THEN round_even(v100 / nv, 0) / 100 END AS wind_mean,
  r100 / 100.0 AS rain_total
FROM municipalities m JOIN s ON m.station_id = s.station_id
