SELECT origin, avg(crselapsedtime) AS avg_value FROM flight_legs GROUP BY origin
