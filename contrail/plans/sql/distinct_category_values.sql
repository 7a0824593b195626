SELECT DISTINCT 'carrier' AS field, carrier AS value FROM flight_legs WHERE carrier IS NOT NULL
UNION
SELECT DISTINCT 'origin', origin FROM flight_legs WHERE origin IS NOT NULL
UNION
SELECT DISTINCT 'dest', dest FROM flight_legs WHERE dest IS NOT NULL
