-- One document per title, with names in place of ids; each person stands at the first place only.
WITH listed AS (
    SELECT tconst, 'directors' AS role, generate_subscripts(ids, 1) AS place, unnest(ids) AS nconst
    FROM (SELECT tconst, string_split(directors, ',') AS ids FROM crew_import)
    UNION ALL SELECT tconst, 'writers', generate_subscripts(ids, 1), unnest(ids)
    FROM (SELECT tconst, string_split(writers, ',') AS ids FROM crew_import)
    UNION ALL SELECT tconst, 'credited', ordering, nconst FROM principals
),
people AS (
    SELECT l.tconst, l.role, list(p.primaryName ORDER BY l.place, l.nconst) AS names
    FROM (SELECT tconst, role, nconst, min(place) AS place FROM listed GROUP BY tconst, role, nconst) l
    JOIN name_basics_import p ON p.nconst = l.nconst WHERE p.primaryName IS NOT NULL
    GROUP BY l.tconst, l.role
),
others AS (
    SELECT t.tconst, list(DISTINCT a.title ORDER BY a.title) AS names
    FROM title_basics_import t JOIN akas a ON a.title_id = t.tconst
    WHERE a.title IS NOT NULL AND a.title IS DISTINCT FROM t.primaryTitle GROUP BY t.tconst
)
SELECT t.tconst, t.title_type, t.primary_title, t.start_year, t.genres, r.averageRating AS average_rating,
       r.numVotes AS num_votes, s.primaryTitle AS series_title, coalesce(o.names, []::VARCHAR[]) AS other_titles,
       coalesce(d.names, []::VARCHAR[]) AS directors, coalesce(w.names, []::VARCHAR[]) AS writers,
       coalesce(c.names, []::VARCHAR[]) AS credited
FROM staged_titles t LEFT JOIN ratings r ON r.tconst = t.tconst
LEFT JOIN episode e ON e.tconst = t.tconst LEFT JOIN title_basics_import s ON s.tconst = e.parent_tconst
LEFT JOIN others o ON o.tconst = t.tconst
LEFT JOIN people d ON d.tconst = t.tconst AND d.role = 'directors'
LEFT JOIN people w ON w.tconst = t.tconst AND w.role = 'writers'
LEFT JOIN people c ON c.tconst = t.tconst AND c.role = 'credited'
