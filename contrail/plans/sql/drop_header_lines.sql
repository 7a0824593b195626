SELECT source_file, line_no, value
FROM flight_lines
WHERE value IS DISTINCT FROM (SELECT arg_min(value, source_file) FROM flight_lines WHERE line_no = 1)
