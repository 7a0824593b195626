SELECT dest, total_flights, ontime_flights
FROM (
  SELECT dest, count(*) FILTER (WHERE arrdelay = 0) AS score, count(*) AS total_flights,
         count(*) FILTER (WHERE arrdelay = 0) AS ontime_flights
  FROM flight_legs
  GROUP BY dest
)
ORDER BY score DESC NULLS LAST, dest ASC
LIMIT 3
