SELECT count(*) FILTER (WHERE depdelaymins > 20) AS n FROM flight_legs
