-- Typed rows of the name.basics dump files that load.
SELECT * FROM loaded_name_basics_import
