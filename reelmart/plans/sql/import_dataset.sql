-- One report row per dump file: data lines, status, first bad line, loaded rows.
SELECT file_name, kind, data_lines, status, first_bad_line, loaded_rows FROM dump_file_outcomes
