SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days
FROM weather GROUP BY station_id
