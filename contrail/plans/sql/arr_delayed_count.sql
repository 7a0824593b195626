SELECT count(*) FILTER (WHERE crselapsedtime > 20) AS n FROM flight_legs
