SELECT origin, dest,
       count(*) AS flights,
       avg(depdelaymins) AS avg_dep_delay,
       avg(arrdelay) AS avg_arr_delay,
       count(*) FILTER (WHERE depdelaymins > 20) AS delayed_over_20,
       count(*) FILTER (WHERE depdelaymins = 0) AS ontime_flights
FROM flight_legs
GROUP BY origin, dest
