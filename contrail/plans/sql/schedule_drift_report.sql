WITH past AS (
    SELECT dofM, dofW, carrier, origin, dest, trunc(crsdeptime) AS crsdeptime, trunc(crsarrtime) AS crsarrtime, crselapsedtime FROM flight_legs
), new AS (
    SELECT dofM, dofW, carrier, origin, dest, trunc(crsdeptime) AS crsdeptime, trunc(crsarrtime) AS crsarrtime, crselapsedtime FROM scheduled_flights
), names AS (
    SELECT feature, value, count(*) FILTER (WHERE side = 0) AS p, count(*) FILTER (WHERE side = 1) AS n FROM (
        UNPIVOT (SELECT 0 AS side, dofM, dofW, carrier, origin, dest FROM past UNION ALL SELECT 1, dofM, dofW, carrier, origin, dest FROM new)
        ON dofM, dofW, carrier, origin, dest INTO NAME feature VALUE value
    ) GROUP BY ALL
), numbers AS (
    SELECT feature, value, count(*) FILTER (WHERE side = 0) AS p, count(*) FILTER (WHERE side = 1) AS n FROM (
        UNPIVOT (SELECT 0 AS side, crsdeptime, crsarrtime, crselapsedtime FROM past UNION ALL SELECT 1, crsdeptime, crsarrtime, crselapsedtime FROM new)
        ON crsdeptime, crsarrtime, crselapsedtime INTO NAME feature VALUE value
    ) GROUP BY ALL
), steps AS (
    SELECT feature, p, n, abs(sum(p) OVER w / sum(p) OVER f - sum(n) OVER w / sum(n) OVER f) AS gap
    FROM numbers WINDOW w AS (PARTITION BY feature ORDER BY value), f AS (PARTITION BY feature)
)
SELECT feature, sum(abs(p / (SELECT count(*) FROM past) - n / (SELECT count(*) FROM new))) / 2 AS shift,
       CAST(coalesce(sum(n) FILTER (WHERE p = 0), 0) AS BIGINT) AS unseen
FROM names GROUP BY feature
UNION ALL
SELECT feature, max(gap), CAST(coalesce(sum(n) FILTER (WHERE p = 0), 0) AS BIGINT) FROM steps GROUP BY feature
