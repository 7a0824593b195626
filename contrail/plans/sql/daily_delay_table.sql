SELECT fl_date, carrier, count(*) AS flights, count(*) - count(depdelaymins) AS cancelled,
       count(*) FILTER (WHERE depdelaymins > 20) AS delayed, sum(depdelaymins) AS delay_mins
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM flight_legs)
GROUP BY fl_date, carrier
