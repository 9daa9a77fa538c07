-- Staged titles.
SELECT * FROM staged_titles
