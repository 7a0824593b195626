SELECT count(*) AS total_flights FROM flight_legs
