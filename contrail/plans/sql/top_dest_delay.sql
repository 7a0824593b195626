SELECT dest, total_flights, delayed_flights
FROM (
  SELECT dest, sum(crselapsedtime) AS score, count(*) AS total_flights,
         count(*) FILTER (WHERE crselapsedtime > 0) AS delayed_flights
  FROM flight_legs
  GROUP BY dest
)
ORDER BY score DESC NULLS LAST, dest ASC
LIMIT 3
