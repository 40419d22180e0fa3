WITH p AS ({phenology_daily})
SELECT station_id, year, generation, min(day) AS first_day, arg_min(acc_dd, day) AS acc_dd
FROM p GROUP BY station_id, year, generation
