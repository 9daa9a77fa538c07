-- Original-title rows of the alternative titles.
SELECT title_id, language FROM original_title_rows
