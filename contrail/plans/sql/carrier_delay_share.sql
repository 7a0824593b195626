WITH delayed AS (
  SELECT carrier, count(*) AS n FROM flight_legs WHERE depdelaymins > 20 GROUP BY carrier
)
SELECT carrier, CAST(n AS DOUBLE) / (SELECT sum(n) FROM delayed) * 100 AS pct
FROM delayed
ORDER BY pct DESC, carrier ASC
LIMIT 10
