SELECT dest, CAST(dense_rank() OVER (ORDER BY dest) - 1 AS INTEGER) AS dest_idx FROM (SELECT DISTINCT dest FROM flight_legs WHERE dest IS NOT NULL)
