-- Per dump file: lines, expected rows, loaded rows and whether they match.
SELECT file_name, file_lines, file_lines - 1 AS expected_rows, loaded_rows,
       loaded_rows = file_lines - 1 AS matches
FROM dump_file_outcomes
