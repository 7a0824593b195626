SELECT tailnum, stddev_pop(dist / NULLIF(crselapsedtime / 60.0, 0)) AS stddev_speed FROM flight_legs GROUP BY tailnum
