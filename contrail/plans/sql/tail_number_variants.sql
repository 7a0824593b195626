WITH used AS (
    SELECT DISTINCT tailnum, carrier,
           trim(translate(upper(tailnum), '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS plain
    FROM flight_legs WHERE tailnum != ''
), counts AS (
    SELECT tailnum, count(*) AS flights FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM flight_legs) GROUP BY tailnum
), pairs AS (
    SELECT DISTINCT a.tailnum, b.tailnum AS variant, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS edits
    FROM used a JOIN used b ON a.carrier = b.carrier AND a.tailnum < b.tailnum AND levenshtein(a.plain, b.plain) <= 1
)
SELECT p.tailnum, variant, edits, c.flights, d.flights AS variant_flights
FROM pairs p JOIN counts c ON c.tailnum = p.tailnum JOIN counts d ON d.tailnum = variant
