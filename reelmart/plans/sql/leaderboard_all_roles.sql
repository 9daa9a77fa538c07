-- The by-role person leaderboard for every category.
SELECT category, primary_name, count(DISTINCT title_key) AS number_of_titles,
       CAST(CAST((20 * sum(CAST(average_rating * 10 AS BIGINT)) + count(average_rating)) // NULLIF(2 * count(average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_ratings_of_titles
FROM credit_pairs WHERE num_votes > 5000 AND category IS NOT NULL
GROUP BY category, primary_name HAVING count(DISTINCT title_key) >= 5
