WITH c AS (
  SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE depdelaymins > 20) AS delayed
  FROM flight_legs GROUP BY carrier
)
SELECT carrier, flights, delayed,
       CAST(delayed AS DOUBLE) / NULLIF(flights, 0) * 100 AS delay_rate_pct,
       CAST(delayed AS DOUBLE) / NULLIF((SELECT sum(delayed) FROM c), 0) * 100 AS share_pct
FROM c
