-- Television against Film above the vote floor: count and exact mean rating.
SELECT d.broad_type, count(*) AS number_of_titles, CAST(CAST((20 * sum(CAST(f.average_rating * 10 AS BIGINT)) + count(f.average_rating)) // NULLIF(2 * count(f.average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS overall_average_rating
FROM fact_title_ratings f JOIN titles_broad d ON d.title_key = f.title_key
WHERE f.num_votes > 5000 AND d.broad_type IN ('Television', 'Film')
GROUP BY d.broad_type
ORDER BY overall_average_rating DESC NULLS FIRST
