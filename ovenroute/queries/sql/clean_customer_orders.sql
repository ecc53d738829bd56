SELECT * EXCLUDE (line_number) FROM lines
