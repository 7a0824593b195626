SELECT tailnum, avg(dist / NULLIF(crselapsedtime / 60.0, 0)) AS avg_speed, stddev_pop(dist / NULLIF(crselapsedtime / 60.0, 0)) AS stddev_speed
FROM flight_legs
GROUP BY tailnum
ORDER BY tailnum ASC NULLS FIRST
LIMIT 5
