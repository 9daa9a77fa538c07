-- The streamed import ends as the batch import: one report row per dump file.
SELECT file_name, kind, data_lines, status, first_bad_line, loaded_rows FROM dump_file_outcomes
