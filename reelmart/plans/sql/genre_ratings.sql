-- Rating and votes of each well-voted movie under its first genre.
SELECT d.genre_1 AS genre, f.average_rating AS rating, f.num_votes AS votes
FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
WHERE d.title_type = 'movie' AND f.num_votes > 5000 AND d.genre_1 IS NOT NULL
ORDER BY genre
