SELECT origin, total_flights, ontime_flights
FROM (
  SELECT origin, count(*) FILTER (WHERE depdelaymins = 0) AS score, count(*) AS total_flights,
         count(*) FILTER (WHERE depdelaymins = 0) AS ontime_flights
  FROM flight_legs
  GROUP BY origin
)
ORDER BY score DESC NULLS LAST, origin ASC
LIMIT 3
