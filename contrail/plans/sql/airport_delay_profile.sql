SELECT origin,
       count(*) AS total_flights,
       sum(depdelaymins) AS delay_mins,
       avg(depdelaymins) AS avg_dep_delay,
       count(*) FILTER (WHERE depdelaymins > 0) AS delayed_flights,
       count(*) FILTER (WHERE depdelaymins > 20) AS delayed_over_20,
       count(*) FILTER (WHERE depdelaymins = 0) AS ontime_flights
FROM flight_legs
GROUP BY origin
