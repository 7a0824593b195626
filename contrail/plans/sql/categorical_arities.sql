SELECT CAST(slot AS INTEGER) AS slot, CAST(arity AS INTEGER) AS arity FROM (
  SELECT 0 AS slot, 31 AS arity
  UNION ALL SELECT 1, 7
  UNION ALL SELECT 4, (SELECT count(DISTINCT carrier) FROM flight_legs)
  UNION ALL SELECT 6, (SELECT count(DISTINCT origin) FROM flight_legs)
  UNION ALL SELECT 7, (SELECT count(DISTINCT dest) FROM flight_legs)
)
