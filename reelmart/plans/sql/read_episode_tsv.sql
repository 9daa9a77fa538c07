-- Typed rows of the title.episode dump files that load.
SELECT * FROM loaded_episode
