WITH d AS (SELECT DISTINCT station_id, day FROM weather),
n AS (SELECT station_id, day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS nxt FROM d)
SELECT station_id, day + 1 AS gap_start, nxt - 1 AS gap_end, CAST(date_diff('day', day, nxt) - 1 AS INTEGER) AS n_days
FROM n WHERE date_diff('day', day, nxt) > 1
