SELECT count(*) FILTER (WHERE depdelaymins = 0 AND arrdelay = 0) AS n FROM flight_legs
