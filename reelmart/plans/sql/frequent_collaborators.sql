-- Pairs of people credited together on at least 5 titles, and the mean rating of these titles.
WITH known AS (
    SELECT DISTINCT tconst, nconst FROM principals
    WHERE tconst IN (SELECT tconst FROM title_basics_import) AND nconst IN (SELECT nconst FROM name_basics_import)
),
shared AS (
    SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS number_of_titles,
           CAST(CAST((20 * sum(CAST(r.averageRating * 10 AS BIGINT)) + count(r.averageRating)) // NULLIF(2 * count(r.averageRating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_rating
    FROM known a JOIN known b ON a.tconst = b.tconst AND a.nconst < b.nconst
    LEFT JOIN ratings r ON r.tconst = a.tconst
    GROUP BY a.nconst, b.nconst HAVING count(*) >= 5
)
SELECT person_a, person_b, a.primaryName AS name_a, b.primaryName AS name_b, number_of_titles, average_rating
FROM shared JOIN name_basics_import a ON a.nconst = person_a JOIN name_basics_import b ON b.nconst = person_b
