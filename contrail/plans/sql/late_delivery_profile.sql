WITH d AS (
  SELECT CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) - CAST(fl_date - DATE '1970-01-01' AS BIGINT) AS days_late
  FROM flight_legs
)
SELECT days_late, count(*) AS flights, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM d) * 100 AS pct
FROM d
GROUP BY days_late
