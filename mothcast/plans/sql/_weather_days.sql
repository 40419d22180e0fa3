SELECT DISTINCT * FROM weather
