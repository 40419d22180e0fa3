WITH heat AS (SELECT *, min(day) OVER (PARTITION BY station_id, year) AS start FROM ({phenology_daily})),
seen AS (SELECT c.capture_id, t.municipality_id, c.day, c.moths, max(h.day) AS heat_day, m.station_id
  FROM captures c JOIN traps t USING (trap_id) JOIN municipalities m USING (municipality_id)
  JOIN heat h ON h.station_id = m.station_id AND h.year = year(c.day) AND h.day BETWEEN c.day - 7 AND c.day
  WHERE c.moths IS NOT NULL AND h.start <= make_date(h.year, 1, 31) GROUP BY ALL),
flown AS (SELECT s.*, h.year, h.generation, h.acc_dd FROM seen s JOIN heat h ON h.station_id = s.station_id AND h.day = s.heat_day),
caught AS (SELECT *, sum(moths) OVER (PARTITION BY municipality_id, year, generation ORDER BY acc_dd) AS so_far,
  sum(moths) OVER (PARTITION BY municipality_id, year, generation) AS total FROM flown)
SELECT municipality_id, year, generation, count(*) AS captures, CAST(sum(moths) AS BIGINT) AS moths,
  min(day) FILTER (moths > 0) AS first_day, min(acc_dd) FILTER (moths > 0) AS first_acc_dd,
  min(acc_dd) FILTER (total > 0 AND 2 * so_far >= total) AS half_acc_dd
FROM caught GROUP BY municipality_id, year, generation
