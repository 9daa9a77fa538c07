-- Typed rows of the title.principals dump files that load.
SELECT * FROM loaded_principals
