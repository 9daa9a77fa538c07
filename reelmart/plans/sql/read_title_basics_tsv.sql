-- Typed rows of the title.basics dump files that load.
SELECT * FROM loaded_title_basics_import
