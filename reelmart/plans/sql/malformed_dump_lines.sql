-- Every bad dump data line with its reason and leftmost offending field.
SELECT file_name, line_number, reason, field, line FROM dump_bad_lines
