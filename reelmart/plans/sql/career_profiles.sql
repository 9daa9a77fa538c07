-- One career summary per person over the distinct titles they are credited on.
WITH known AS (
    SELECT DISTINCT tconst, nconst, category FROM principals
    WHERE tconst IN (SELECT tconst FROM title_basics_import) AND nconst IN (SELECT nconst FROM name_basics_import)
),
careers AS (
    SELECT k.nconst, count(*) AS number_of_titles, min(t.startYear) AS first_year, max(t.startYear) AS last_year,
           CAST(CAST((20 * sum(CAST(r.averageRating * 10 AS BIGINT)) + count(r.averageRating)) // NULLIF(2 * count(r.averageRating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_rating
    FROM (SELECT DISTINCT nconst, tconst FROM known) k JOIN title_basics_import t ON t.tconst = k.tconst
    LEFT JOIN ratings r ON r.tconst = k.tconst GROUP BY k.nconst
),
breaks AS (
    SELECT nconst, max(gap) AS longest_break
    FROM (SELECT nconst, startYear - lag(startYear) OVER (PARTITION BY nconst ORDER BY startYear) AS gap
          FROM (SELECT DISTINCT k.nconst, t.startYear FROM known k JOIN title_basics_import t ON t.tconst = k.tconst
                WHERE t.startYear IS NOT NULL)) GROUP BY nconst
),
roles AS (
    SELECT nconst, list(category ORDER BY n DESC, category) AS categories
    FROM (SELECT nconst, category, count(*) AS n FROM known WHERE category IS NOT NULL GROUP BY nconst, category)
    GROUP BY nconst
),
best AS (
    SELECT k.nconst, t.tconst, t.primaryTitle
    FROM known k JOIN title_basics_import t ON t.tconst = k.tconst JOIN ratings r ON r.tconst = k.tconst
    WHERE r.numVotes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k.nconst ORDER BY r.numVotes DESC, t.tconst) = 1
)
SELECT p.nconst, p.primaryName AS primary_name, coalesce(c.number_of_titles, 0) AS number_of_titles, c.first_year, c.last_year,
       b.longest_break, coalesce(r.categories, []::VARCHAR[]) AS categories, c.average_rating,
       m.tconst AS best_known_tconst, m.primaryTitle AS best_known_title
FROM name_basics_import p LEFT JOIN careers c ON c.nconst = p.nconst LEFT JOIN breaks b ON b.nconst = p.nconst
LEFT JOIN roles r ON r.nconst = p.nconst LEFT JOIN best m ON m.nconst = p.nconst
