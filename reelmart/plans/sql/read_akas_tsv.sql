-- Typed rows of the title.akas dump files that load.
SELECT * FROM loaded_akas
