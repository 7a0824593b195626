WITH delivered AS (SELECT DISTINCT * FROM flight_legs),
placed AS (
  SELECT carrier, CAST(loaded_at AS DATE) AS landing_day,
         row_number() OVER (PARTITION BY dofM, dofW, carrier, tailnum, flnum, org_id, origin, dest_id, dest, crsdeptime, deptime, depdelaymins, crsarrtime, arrtime, arrdelay, crselapsedtime, dist, fl_date ORDER BY loaded_at) > 1 AS again
  FROM delivered
)
SELECT carrier, landing_day, count(*) AS deliveries, count(*) FILTER (WHERE again) AS redeliveries,
       count(*) FILTER (WHERE again) / CAST(count(*) AS DOUBLE) * 100 AS redelivery_pct
FROM placed GROUP BY ALL
