SELECT dofW, count(DISTINCT tailnum) AS planes FROM flight_legs GROUP BY dofW
