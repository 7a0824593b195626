SELECT origin, CAST(dense_rank() OVER (ORDER BY origin) - 1 AS INTEGER) AS origin_idx FROM (SELECT DISTINCT origin FROM flight_legs WHERE origin IS NOT NULL)
