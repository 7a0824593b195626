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
(SELECT 'top_origins.n' AS section, row_number() OVER (ORDER BY n DESC, origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s QUALIFY row_number() OVER (ORDER BY n DESC, origin ASC) <= 5)
UNION ALL
(SELECT 'top_destinations.n' AS section, row_number() OVER (ORDER BY n DESC, dest ASC) AS position, CAST(dest AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT dest, count(*) AS n, sum(crselapsedtime) AS el_sum, count(*) FILTER (WHERE crselapsedtime > 0) AS el_pos, count(*) FILTER (WHERE crselapsedtime = 0) AS el_zero, sum(arrdelay) AS arr_sum, count(*) FILTER (WHERE arrdelay > 0) AS arr_pos, count(*) FILTER (WHERE arrdelay = 0) AS arr_zero FROM flights GROUP BY dest) s QUALIFY row_number() OVER (ORDER BY n DESC, dest ASC) <= 5)
UNION ALL
(SELECT 'avg_dep_delay_by_origin.avg_dep_delay' AS section, row_number() OVER (ORDER BY origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(dep_avg AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s)
UNION ALL
(SELECT 'avg_arrival_by_origin.avg_value' AS section, row_number() OVER (ORDER BY origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(el_avg AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s)
UNION ALL
(SELECT 'dep_delayed_count.n' AS section, 1 AS position, '' AS key, CAST(count(*) FILTER (WHERE depdelaymins > 20) AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'arr_delayed_count.n' AS section, 1 AS position, '' AS key, CAST(count(*) FILTER (WHERE crselapsedtime > 20) AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'total_delay_count.n' AS section, 1 AS position, '' AS key, CAST(count(*) FILTER (WHERE depdelaymins > 20) + count(*) FILTER (WHERE crselapsedtime > 20) AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'both_delayed_count.n' AS section, 1 AS position, '' AS key, CAST(count(*) FILTER (WHERE depdelaymins > 20 AND crselapsedtime > 20) AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'not_delayed_count.n' AS section, 1 AS position, '' AS key, CAST(count(*) FILTER (WHERE depdelaymins = 0 AND crselapsedtime = 20) AS DOUBLE) AS value FROM flights)
UNION ALL
(SELECT 'top_origin_delay.total_flights' AS section, row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s QUALIFY row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) <= 3)
UNION ALL
(SELECT 'top_origin_delay.delayed_flights' AS section, row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(dep_pos AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s QUALIFY row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) <= 3)
UNION ALL
(SELECT 'top_dest_delay.total_flights' AS section, row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) AS position, CAST(dest AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT dest, count(*) AS n, sum(crselapsedtime) AS el_sum, count(*) FILTER (WHERE crselapsedtime > 0) AS el_pos, count(*) FILTER (WHERE crselapsedtime = 0) AS el_zero, sum(arrdelay) AS arr_sum, count(*) FILTER (WHERE arrdelay > 0) AS arr_pos, count(*) FILTER (WHERE arrdelay = 0) AS arr_zero FROM flights GROUP BY dest) s QUALIFY row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) <= 3)
UNION ALL
(SELECT 'top_dest_delay.delayed_flights' AS section, row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) AS position, CAST(dest AS VARCHAR) AS key, CAST(el_pos AS DOUBLE) AS value FROM (SELECT dest, count(*) AS n, sum(crselapsedtime) AS el_sum, count(*) FILTER (WHERE crselapsedtime > 0) AS el_pos, count(*) FILTER (WHERE crselapsedtime = 0) AS el_zero, sum(arrdelay) AS arr_sum, count(*) FILTER (WHERE arrdelay > 0) AS arr_pos, count(*) FILTER (WHERE arrdelay = 0) AS arr_zero FROM flights GROUP BY dest) s QUALIFY row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) <= 3)
UNION ALL
(SELECT 'top_origin_ontime.total_flights' AS section, row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s QUALIFY row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) <= 3)
UNION ALL
(SELECT 'top_origin_ontime.ontime_flights' AS section, row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) AS position, CAST(origin AS VARCHAR) AS key, CAST(dep_zero AS DOUBLE) AS value FROM (SELECT origin, count(*) AS n, sum(depdelaymins) AS dep_sum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg, count(*) FILTER (WHERE depdelaymins > 0) AS dep_pos, count(*) FILTER (WHERE depdelaymins = 0) AS dep_zero FROM flights GROUP BY origin) s QUALIFY row_number() OVER (ORDER BY dep_sum DESC NULLS LAST, origin ASC) <= 3)
UNION ALL
(SELECT 'top_dest_ontime.total_flights' AS section, row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) AS position, CAST(dest AS VARCHAR) AS key, CAST(n AS DOUBLE) AS value FROM (SELECT dest, count(*) AS n, sum(crselapsedtime) AS el_sum, count(*) FILTER (WHERE crselapsedtime > 0) AS el_pos, count(*) FILTER (WHERE crselapsedtime = 0) AS el_zero, sum(arrdelay) AS arr_sum, count(*) FILTER (WHERE arrdelay > 0) AS arr_pos, count(*) FILTER (WHERE arrdelay = 0) AS arr_zero FROM flights GROUP BY dest) s QUALIFY row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) <= 3)
UNION ALL
(SELECT 'top_dest_ontime.ontime_flights' AS section, row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) AS position, CAST(dest AS VARCHAR) AS key, CAST(el_zero AS DOUBLE) AS value FROM (SELECT dest, count(*) AS n, sum(crselapsedtime) AS el_sum, count(*) FILTER (WHERE crselapsedtime > 0) AS el_pos, count(*) FILTER (WHERE crselapsedtime = 0) AS el_zero, sum(arrdelay) AS arr_sum, count(*) FILTER (WHERE arrdelay > 0) AS arr_pos, count(*) FILTER (WHERE arrdelay = 0) AS arr_zero FROM flights GROUP BY dest) s QUALIFY row_number() OVER (ORDER BY el_sum DESC NULLS LAST, dest ASC) <= 3)
UNION ALL
(SELECT 'tails_highest_dep_delay.avg_value' AS section, row_number() OVER (ORDER BY dep_avg DESC, tailnum ASC NULLS FIRST) AS position, CAST(tailnum AS VARCHAR) AS key, CAST(dep_avg AS DOUBLE) AS value FROM (SELECT * FROM (SELECT tailnum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg FROM flights GROUP BY tailnum) WHERE dep_avg IS NOT NULL) s QUALIFY row_number() OVER (ORDER BY dep_avg DESC, tailnum ASC NULLS FIRST) <= 3)
UNION ALL
(SELECT 'tails_lowest_dep_delay.avg_value' AS section, row_number() OVER (ORDER BY dep_avg ASC, tailnum ASC NULLS FIRST) AS position, CAST(tailnum AS VARCHAR) AS key, CAST(dep_avg AS DOUBLE) AS value FROM (SELECT * FROM (SELECT tailnum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg FROM flights GROUP BY tailnum) WHERE dep_avg IS NOT NULL) s QUALIFY row_number() OVER (ORDER BY dep_avg ASC, tailnum ASC NULLS FIRST) <= 3)
UNION ALL
(SELECT 'tails_highest_arrival.avg_value' AS section, row_number() OVER (ORDER BY el_avg DESC, tailnum ASC NULLS FIRST) AS position, CAST(tailnum AS VARCHAR) AS key, CAST(el_avg AS DOUBLE) AS value FROM (SELECT * FROM (SELECT tailnum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg FROM flights GROUP BY tailnum) WHERE el_avg IS NOT NULL) s QUALIFY row_number() OVER (ORDER BY el_avg DESC, tailnum ASC NULLS FIRST) <= 3)
UNION ALL
(SELECT 'tails_lowest_arrival.avg_value' AS section, row_number() OVER (ORDER BY el_avg ASC, tailnum ASC NULLS FIRST) AS position, CAST(tailnum AS VARCHAR) AS key, CAST(el_avg AS DOUBLE) AS value FROM (SELECT * FROM (SELECT tailnum, avg(depdelaymins) AS dep_avg, avg(crselapsedtime) AS el_avg, avg(arrdelay) AS arr_avg FROM flights GROUP BY tailnum) WHERE el_avg IS NOT NULL) s QUALIFY row_number() OVER (ORDER BY el_avg ASC, tailnum ASC NULLS FIRST) <= 3)
) r
