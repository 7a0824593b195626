WITH classified AS (
  SELECT source_file, line_no, value, f,
    CASE
      WHEN value = 'dofM,dofW,carrier,tailnum,flnum,org_id,origin,dest_id,dest,crsdeptime,deptime,depdelaymins,crsarrtime,arrtime,arrdelay,crselapsedtime,dist' THEN 'header'
      WHEN value IS NULL OR value = '' THEN 'blank'
      WHEN len(f) < 17 THEN 'too_few_fields'
      WHEN NOT (
        regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[10], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[11], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[12], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[13], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[14], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[15], '-?[0-9]+([.][0-9]+)?')
        AND regexp_full_match(f[16], '-?[0-9]+([.][0-9]+)?')
      ) THEN 'bad_number'
      ELSE 'accepted'
    END AS outcome
  FROM (SELECT *, string_split(value, ',') AS f FROM flight_lines)
)
SELECT source_file, line_no, value, outcome AS reason FROM classified WHERE outcome IN ('blank', 'too_few_fields', 'bad_number')
