WITH pairs AS (
  SELECT m.municipality_id, s.station_id,
    2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km, m.altitude - s.altitude AS altitude_diff
  FROM (
    SELECT m.municipality_id, m.altitude, s.station_id,
      pow(sin((radians(s.lat) - radians(m.lat)) / 2), 2)
        + cos(radians(m.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(m.lon)) / 2), 2) AS a
    FROM municipalities m, stations s
    WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL) x
  JOIN municipalities m ON m.municipality_id = x.municipality_id
  JOIN stations s ON s.station_id = x.station_id)
SELECT municipality_id, CAST(rank AS INTEGER) AS rank, station_id, distance_km, altitude_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY municipality_id ORDER BY distance_km, station_id) AS rank FROM pairs)
WHERE rank <= 5
