SELECT count(*) FILTER (WHERE arrdelay > 20) AS n FROM flight_legs
