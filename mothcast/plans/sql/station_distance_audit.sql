WITH d AS (SELECT DISTINCT * FROM station_distances),
j AS (
  SELECT d.municipality_id, d.station_id, d.distance_km, d.altitude_diff, m.lat AS mlat, m.lon AS mlon,
    m.altitude AS malt, s.lat AS slat, s.lon AS slon, s.altitude AS salt,
    pow(sin((radians(s.lat) - radians(m.lat)) / 2), 2)
      + cos(radians(m.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(m.lon)) / 2), 2) AS a
  FROM d LEFT JOIN municipalities m ON d.municipality_id = m.municipality_id
  LEFT JOIN stations s ON d.station_id = s.station_id),
g AS (SELECT *, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS gc FROM j)
SELECT municipality_id, station_id, distance_km, gc AS great_circle_km,
  CASE WHEN gc = 0 THEN NULL ELSE distance_km / gc END AS road_ratio,
  altitude_diff AS stored_altitude_diff, malt - salt AS current_altitude_diff,
  abs(altitude_diff - (malt - salt)) > 1 AS altitude_mismatch
FROM g
