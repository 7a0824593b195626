SELECT * EXCLUDE (loaded_at), CAST(max(loaded_at) AS TIMESTAMP) AS loaded_at FROM flight_legs GROUP BY ALL
