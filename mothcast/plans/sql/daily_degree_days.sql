SELECT station_id, day, round_even(raw_dd * 10, 0) / 10 AS dd FROM ({degree_days})
