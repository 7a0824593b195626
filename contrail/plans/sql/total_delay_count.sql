SELECT count(*) FILTER (WHERE depdelaymins > 20) + count(*) FILTER (WHERE crselapsedtime > 20) AS n FROM flight_legs
