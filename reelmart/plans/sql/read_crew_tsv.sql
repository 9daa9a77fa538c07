-- Typed rows of the title.crew dump files that load.
SELECT * FROM loaded_crew_import
