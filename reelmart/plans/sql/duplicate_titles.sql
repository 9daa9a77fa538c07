-- Titles listed again under another id: same name, type, place in a series and a shared person, at most a year apart.
WITH names AS (
    SELECT DISTINCT tconst, nfc_normalize(trim(regexp_replace(lower(name),
        '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name
    FROM (SELECT tconst, primaryTitle AS name FROM title_basics_import
          UNION ALL SELECT tconst, originalTitle FROM title_basics_import
          UNION ALL SELECT title_id, title FROM akas)
),
candidates AS (
    SELECT DISTINCT t.tconst, n.name, t.titleType, t.startYear, e.parent_tconst, e.season_number, e.episode_number, p.nconst
    FROM title_basics_import t JOIN names n ON n.tconst = t.tconst AND n.name <> ''
    JOIN principals p ON p.tconst = t.tconst AND p.nconst IS NOT NULL
    LEFT JOIN episode e ON e.tconst = t.tconst
),
pairs AS (
    SELECT DISTINCT a.tconst AS a, b.tconst AS b
    FROM candidates a JOIN candidates b ON a.name = b.name AND a.nconst = b.nconst AND a.titleType = b.titleType
        AND a.tconst <> b.tconst AND abs(a.startYear - b.startYear) <= 1
        AND a.parent_tconst IS NOT DISTINCT FROM b.parent_tconst AND a.season_number IS NOT DISTINCT FROM b.season_number
        AND a.episode_number IS NOT DISTINCT FROM b.episode_number
)
SELECT DISTINCT t.tconst, g.group_id, t.primaryTitle AS primary_title, t.startYear AS start_year
FROM title_basics_import t JOIN (
    WITH RECURSIVE reached AS (
        SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON p.a = r.b
    )
    SELECT a AS tconst, least(a, min(b)) AS group_id FROM reached GROUP BY a
) g ON g.tconst = t.tconst
