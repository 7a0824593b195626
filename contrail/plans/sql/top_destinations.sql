SELECT dest, count(*) AS n FROM flight_legs GROUP BY dest ORDER BY n DESC, dest ASC NULLS FIRST LIMIT 5
