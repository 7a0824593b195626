WITH flights AS (
    SELECT carrier, origin, dest, dofW, CAST(trunc(crsdeptime / 100) AS INTEGER) AS hour, depdelaymins > 20 AS late
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM flight_legs) WHERE depdelaymins IS NOT NULL
), general AS (SELECT count(*) AS n, avg(CAST(late AS INTEGER)) AS share FROM flights)
SELECT carrier, origin, dest, dofW, hour, count(*) AS flights, count(*) FILTER (WHERE late) AS delayed,
       avg(CAST(late AS INTEGER)) / any_value(share) AS lift
FROM flights, general
GROUP BY CUBE (carrier, origin, dest, dofW, hour)
HAVING count(*) >= 0.001 * any_value(n) AND avg(CAST(late AS INTEGER)) >= 1.5 * any_value(share) AND any_value(share) > 0
   AND grouping(carrier, origin, dest, dofW, hour) < 31
