SELECT CAST(row_number() OVER (ORDER BY probability, municipality_id) AS INTEGER) AS rank, municipality_id, probability
FROM predictions WHERE day = (SELECT max(day) FROM predictions) AND probability IS NOT NULL
ORDER BY probability, municipality_id LIMIT 40
