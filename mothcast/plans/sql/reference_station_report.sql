SELECT m.municipality_id, m.name AS municipality_name, m.altitude AS municipality_altitude, m.station_id,
  s.name AS station_name, s.altitude AS station_altitude, d.distance_km, d.altitude_diff
FROM municipalities m
JOIN stations s ON m.station_id = s.station_id
JOIN (SELECT DISTINCT * FROM station_distances) d ON d.municipality_id = m.municipality_id AND d.station_id = m.station_id
