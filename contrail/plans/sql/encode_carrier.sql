SELECT carrier, CAST(dense_rank() OVER (ORDER BY carrier) - 1 AS INTEGER) AS carrier_idx FROM (SELECT DISTINCT carrier FROM flight_legs WHERE carrier IS NOT NULL)
