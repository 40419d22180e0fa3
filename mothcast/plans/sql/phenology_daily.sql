WITH d AS (SELECT station_id, day, CAST(round_even(raw_dd * 10, 0) AS BIGINT) AS dd10 FROM ({degree_days})),
a AS (SELECT *, CAST(year(day) AS INTEGER) AS year, CAST(weekofyear(day) AS INTEGER) AS week,
        sum(dd10) OVER (PARTITION BY station_id, year(day) ORDER BY day ROWS UNBOUNDED PRECEDING) AS acc10 FROM d),
g AS (SELECT *, CAST(CASE WHEN acc10 >= 1000 THEN floor((acc10 - 1000) / 6000) + 1 ELSE 0 END AS INTEGER) AS generation
      FROM a)
SELECT station_id, day, year, week, dd10 / 10.0 AS dd, acc10 / 10.0 AS acc_dd, generation,
  CAST(sum(CASE WHEN dd10 > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY station_id, year, generation ORDER BY day
       ROWS UNBOUNDED PRECEDING) AS INTEGER) AS active_days
FROM g
