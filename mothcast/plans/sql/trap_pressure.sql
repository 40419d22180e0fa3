WITH r AS ({capture_rows}),
w AS (
  SELECT *,
    sum(moths) OVER (PARTITION BY municipality_id ORDER BY day, trap_id, capture_id
                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    lag(yr, 3) OVER (PARTITION BY municipality_id ORDER BY day, trap_id, capture_id) AS y3
  FROM r)
SELECT capture_id, municipality_id, trap_id, day, moths,
  CAST(CASE WHEN y3 IS NULL OR y3 <> yr THEN 0 ELSE least(3, s3) END AS INTEGER) AS pressure
FROM w
