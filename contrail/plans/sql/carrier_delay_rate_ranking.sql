SELECT carrier, flights, delayed, delay_rate_pct
FROM (
  SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE depdelaymins > 20) AS delayed,
         CAST(count(*) FILTER (WHERE depdelaymins > 20) AS DOUBLE) / count(*) * 100 AS delay_rate_pct
  FROM flight_legs
  GROUP BY carrier
)
ORDER BY delay_rate_pct DESC NULLS LAST, carrier ASC
LIMIT 10
