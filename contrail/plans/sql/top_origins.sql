SELECT origin, count(*) AS n FROM flight_legs GROUP BY origin ORDER BY n DESC, origin ASC NULLS FIRST LIMIT 5
