SELECT count(*) FILTER (WHERE depdelaymins > 20 OR arrdelay > 20) AS n FROM flight_legs
