SELECT origin, avg(depdelaymins) AS avg_dep_delay FROM flight_legs GROUP BY origin
