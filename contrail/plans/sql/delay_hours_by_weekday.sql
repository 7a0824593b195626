SELECT dofW, sum(depdelaymins) / 60.0 AS delay_hours FROM flight_legs GROUP BY dofW ORDER BY dofW ASC NULLS FIRST LIMIT 7
