SELECT tailnum, dist / NULLIF(crselapsedtime / 60.0, 0) AS speed FROM flight_legs
