SELECT dofW, count(*) AS n FROM flight_legs GROUP BY dofW ORDER BY dofW ASC NULLS FIRST LIMIT 7
