SELECT DISTINCT * FROM weather
WHERE day BETWEEN make_date(year((SELECT max(CAST(requested_at AS DATE)) FROM station_payloads) - 1), 1, 1)
  AND (SELECT max(CAST(requested_at AS DATE)) FROM station_payloads) - 1
