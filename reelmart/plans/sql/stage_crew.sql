-- Staged crew: director and writer id lists.
SELECT tconst,
       CASE WHEN directors IS NULL THEN NULL WHEN directors = '' THEN []::VARCHAR[]
            ELSE string_split(directors, ',') END AS directors,
       CASE WHEN writers IS NULL THEN NULL WHEN writers = '' THEN []::VARCHAR[]
            ELSE string_split(writers, ',') END AS writers
FROM crew_import
