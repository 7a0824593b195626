SELECT tailnum, avg(dist / NULLIF(crselapsedtime / 60.0, 0)) AS avg_speed FROM flight_legs GROUP BY tailnum
