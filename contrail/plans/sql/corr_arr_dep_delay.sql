SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS corr
FROM (SELECT arrdelay AS x, depdelaymins AS y FROM flight_legs)
WHERE x IS NOT NULL AND y IS NOT NULL
