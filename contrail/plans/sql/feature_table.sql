WITH carrier_codes AS (SELECT carrier, CAST(dense_rank() OVER (ORDER BY carrier) - 1 AS DOUBLE) AS carrier_idx FROM (SELECT DISTINCT carrier FROM flight_legs WHERE carrier IS NOT NULL)),
origin_codes AS (SELECT origin, CAST(dense_rank() OVER (ORDER BY origin) - 1 AS DOUBLE) AS origin_idx FROM (SELECT DISTINCT origin FROM flight_legs WHERE origin IS NOT NULL)),
dest_codes AS (SELECT dest, CAST(dense_rank() OVER (ORDER BY dest) - 1 AS DOUBLE) AS dest_idx FROM (SELECT DISTINCT dest FROM flight_legs WHERE dest IS NOT NULL))
SELECT CAST(CASE WHEN f.depdelaymins > 40 THEN 1 ELSE 0 END AS DOUBLE) AS label,
       CAST(CAST(f.dofM AS INTEGER) - 1 AS DOUBLE) AS monthday,
       CAST(CAST(f.dofW AS INTEGER) - 1 AS DOUBLE) AS weekday,
       CAST(trunc(f.crsdeptime) AS DOUBLE) AS crsdeptime,
       CAST(trunc(f.crsarrtime) AS DOUBLE) AS crsarrtime,
       coalesce(c.carrier_idx, (SELECT count(*) FROM carrier_codes)) AS carrier_idx,
       CAST(f.crselapsedtime AS DOUBLE) AS crselapsedtime,
       coalesce(o.origin_idx, (SELECT count(*) FROM origin_codes)) AS origin_idx,
       coalesce(d.dest_idx, (SELECT count(*) FROM dest_codes)) AS dest_idx
FROM flight_legs f
LEFT JOIN carrier_codes c ON f.carrier = c.carrier
LEFT JOIN origin_codes o ON f.origin = o.origin
LEFT JOIN dest_codes d ON f.dest = d.dest
