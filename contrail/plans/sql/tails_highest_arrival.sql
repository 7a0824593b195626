SELECT tailnum, avg_value
FROM (SELECT tailnum, avg(crselapsedtime) AS avg_value FROM flight_legs GROUP BY tailnum)
WHERE avg_value IS NOT NULL
ORDER BY avg_value DESC, tailnum ASC NULLS FIRST
LIMIT 3
