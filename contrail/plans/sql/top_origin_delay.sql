SELECT origin, total_flights, delayed_flights
FROM (
  SELECT origin, sum(depdelaymins) AS score, count(*) AS total_flights,
         count(*) FILTER (WHERE depdelaymins > 0) AS delayed_flights
  FROM flight_legs
  GROUP BY origin
)
ORDER BY score DESC NULLS LAST, origin ASC
LIMIT 3
