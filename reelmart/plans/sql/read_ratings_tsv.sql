-- Typed rows of the title.ratings dump files that load.
SELECT * FROM loaded_ratings
