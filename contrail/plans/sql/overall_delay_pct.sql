SELECT CAST(count(*) FILTER (WHERE depdelaymins > 20) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS pct FROM flight_legs
