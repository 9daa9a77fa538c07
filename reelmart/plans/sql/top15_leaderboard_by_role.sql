-- The 15 leading directors, ranked.
WITH board AS (
    SELECT primary_name, count(DISTINCT title_key) AS number_of_titles,
           CAST(CAST((20 * sum(CAST(average_rating * 10 AS BIGINT)) + count(average_rating)) // NULLIF(2 * count(average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_ratings_of_titles
    FROM credit_pairs WHERE num_votes > 5000 AND category = 'director'
    GROUP BY primary_name HAVING count(DISTINCT title_key) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY number_of_titles DESC,
            average_ratings_of_titles DESC NULLS FIRST, primary_name NULLS LAST) AS INTEGER) AS rank,
       primary_name, number_of_titles, average_ratings_of_titles
FROM board ORDER BY rank LIMIT 15
