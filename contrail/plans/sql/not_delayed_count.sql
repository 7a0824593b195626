SELECT count(*) FILTER (WHERE depdelaymins = 0 AND crselapsedtime = 20) AS n FROM flight_legs
