-- Crew-listed directors and writers with no matching credit.
WITH listed AS (
    SELECT DISTINCT tconst, 'director' AS category, unnest(directors) AS nconst
    FROM (SELECT tconst, string_split(directors, ',') AS directors FROM crew_import
          WHERE directors IS NOT NULL AND directors <> '')
    UNION
    SELECT DISTINCT tconst, 'writer', unnest(writers)
    FROM (SELECT tconst, string_split(writers, ',') AS writers FROM crew_import
          WHERE writers IS NOT NULL AND writers <> '')
)
SELECT tconst, category, nconst FROM listed l
WHERE nconst <> '' AND NOT EXISTS (
    SELECT 1 FROM principals p
    WHERE p.tconst = l.tconst AND p.nconst = l.nconst AND p.category = l.category)
