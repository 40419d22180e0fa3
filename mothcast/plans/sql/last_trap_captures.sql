SELECT trap_id, CAST(rank AS INTEGER) AS rank, capture_id, day, moths FROM (
  SELECT *, row_number() OVER (PARTITION BY trap_id ORDER BY day DESC NULLS LAST, capture_id DESC) AS rank
  FROM captures) WHERE rank <= 30
