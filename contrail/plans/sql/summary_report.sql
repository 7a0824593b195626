WITH classified AS (
  SELECT source_file, line_no, value, f,
    CASE
      WHEN value = 'dofM,dofW,carrier,tailnum,flnum,org_id,origin,dest_id,dest,crsdeptime,deptime,depdelaymins,crsarrtime,arrtime,arrdelay,crselapsedtime,dist' THEN 'header'
      WHEN value IS NULL OR value = '' THEN 'blank'
      WHEN len(f) < 17 THEN 'too_few_fields'
      WHEN NOT (
        regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[10], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[11], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[12], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[13], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[14], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[15], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[16], '-?[0-9]+([.][0-9]+)?')
      ) THEN 'bad_number'
      ELSE 'accepted'
    END AS outcome
  FROM (SELECT *, string_split(value, ',') AS f FROM flight_lines)
),
flights AS (
SELECT f[1] AS dofM, f[2] AS dofW, f[3] AS carrier, f[4] AS tailnum, CAST(f[5] AS INTEGER) AS flnum,
       f[6] AS org_id, f[7] AS origin, f[8] AS dest_id, f[9] AS dest,
       CAST(f[10] AS DOUBLE) AS crsdeptime, CAST(f[11] AS DOUBLE) AS deptime, CAST(f[12] AS DOUBLE) AS depdelaymins,
       CAST(f[13] AS DOUBLE) AS crsarrtime, CAST(f[14] AS DOUBLE) AS arrtime, CAST(f[15] AS DOUBLE) AS arrdelay,
       CAST(f[16] AS DOUBLE) AS crselapsedtime, CAST(f[17] AS INTEGER) AS dist
FROM classified WHERE outcome = 'accepted'
)
SELECT section, CAST(position AS INTEGER) AS position, key, value FROM (
(SELECT 'total_flights.total_flights' AS section, 1 AS position, '' AS key, CAST(count(*) AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'top_origins.n' AS section, row_number() OVER (ORDER BY n DESC, origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n FROM flights GROUP BY origin) s QUALIFY row_number() OVER (ORDER BY n DESC, origin ASC) <= 5)
UNION ALL
(SELECT 'top_destinations.n' AS section, row_number() OVER (ORDER BY n DESC, dest ASC) AS position, CAST(dest AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT dest, count(*) AS n FROM flights GROUP BY dest) s QUALIFY row_number() OVER (ORDER BY n DESC, dest ASC) <= 5)
UNION ALL
(SELECT 'speed_preview.avg_speed' AS section, row_number() OVER (ORDER BY tailnum ASC NULLS FIRST) AS position, CAST(tailnum AS VARCHAR) AS key, CAST(a AS DOUBLE) AS value FROM (SELECT tailnum, avg(dist / NULLIF(crselapsedtime / 60.0, 0)) AS a, stddev_pop(dist / NULLIF(crselapsedtime / 60.0, 0)) AS s FROM flights GROUP BY tailnum) s QUALIFY row_number() OVER (ORDER BY tailnum ASC NULLS FIRST) <= 5)
UNION ALL
(SELECT 'speed_preview.stddev_speed' AS section, row_number() OVER (ORDER BY tailnum ASC NULLS FIRST) AS position, CAST(tailnum AS VARCHAR) AS key, CAST(s AS DOUBLE) AS value FROM (SELECT tailnum, avg(dist / NULLIF(crselapsedtime / 60.0, 0)) AS a, stddev_pop(dist / NULLIF(crselapsedtime / 60.0, 0)) AS s FROM flights GROUP BY tailnum) s QUALIFY row_number() OVER (ORDER BY tailnum ASC NULLS FIRST) <= 5)
UNION ALL
(SELECT 'corr_distance_speed.corr', 1, '', CAST((SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END FROM (SELECT CAST(dist AS DOUBLE) AS x, dist / NULLIF(crselapsedtime / 60.0, 0) AS y FROM flights) WHERE x IS NOT NULL AND y IS NOT NULL) AS DOUBLE))
UNION ALL
(SELECT 'corr_arr_dep_delay.corr', 1, '', CAST((SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END FROM (SELECT arrdelay AS x, depdelaymins AS y FROM flights) WHERE x IS NOT NULL AND y IS NOT NULL) AS DOUBLE))
UNION ALL
(SELECT 'flights_by_weekday.n' AS section, row_number() OVER (ORDER BY dofW ASC) AS position, CAST(dofW AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT dofW, count(*) AS n, sum(depdelaymins) / 60.0 AS h, avg(depdelaymins) / 60.0 AS m FROM flights GROUP BY dofW) s QUALIFY row_number() OVER (ORDER BY dofW ASC) <= 7)
UNION ALL
(SELECT 'delay_hours_by_weekday.delay_hours' AS section, row_number() OVER (ORDER BY dofW ASC) AS position, CAST(dofW AS VARCHAR) AS key, CAST(h AS DOUBLE) AS value FROM (SELECT dofW, count(*) AS n, sum(depdelaymins) / 60.0 AS h, avg(depdelaymins) / 60.0 AS m FROM flights GROUP BY dofW) s QUALIFY row_number() OVER (ORDER BY dofW ASC) <= 7)
UNION ALL
(SELECT 'overall_delay_pct.pct' AS section, 1 AS position, '' AS key, CAST(CAST(count(*) FILTER (WHERE depdelaymins > 20) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'carrier_delay_share.pct' AS section, row_number() OVER (ORDER BY pct DESC, carrier ASC) AS position, CAST(carrier AS VARCHAR) AS key, CAST(pct AS DOUBLE) AS value FROM (SELECT carrier, CAST(n AS DOUBLE) / (SELECT count(*) FROM flights WHERE depdelaymins > 20) * 100 AS pct FROM (SELECT carrier, count(*) AS n FROM flights WHERE depdelaymins > 20 GROUP BY carrier)) s QUALIFY row_number() OVER (ORDER BY pct DESC, carrier ASC) <= 10)
) r
