WITH run AS (SELECT max(CAST(requested_at AS DATE)) - 1 AS expected FROM station_payloads),
last AS (SELECT station_id, max(day) AS last_day FROM weather GROUP BY station_id)
SELECT s.station_id, last.last_day, CAST(date_diff('day', last.last_day, run.expected) AS INTEGER) AS days_behind
FROM stations s LEFT JOIN last ON s.station_id = last.station_id, run
WHERE last.last_day IS NULL OR last.last_day < run.expected
