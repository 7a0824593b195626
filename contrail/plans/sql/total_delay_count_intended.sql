SELECT count(*) FILTER (WHERE depdelaymins > 20) + count(*) FILTER (WHERE arrdelay > 20) AS n FROM flight_legs
