WITH working AS (SELECT station_id FROM stations WHERE station_id IN (SELECT station_id FROM weather WHERE day >= DATE '2024-06-01')),
nearest AS (SELECT municipality_id, station_id AS best FROM station_distances JOIN working USING (station_id)
            WHERE distance_km IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY distance_km, station_id) = 1)
SELECT municipality_id, name, altitude,
       CASE WHEN w.station_id IS NOT NULL THEN m.station_id ELSE coalesce(best, m.station_id) END AS station_id, lat, lon
FROM municipalities m LEFT JOIN nearest USING (municipality_id) LEFT JOIN working w ON m.station_id = w.station_id
