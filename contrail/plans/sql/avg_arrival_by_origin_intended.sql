SELECT origin, avg(arrdelay) AS avg_value FROM flight_legs GROUP BY origin
