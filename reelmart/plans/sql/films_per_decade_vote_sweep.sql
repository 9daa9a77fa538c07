-- Well-rated movies per decade at every vote floor 0, 500, ..., 50000.
WITH floors AS (SELECT CAST(unnest(generate_series(0, 50000, 500)) AS INTEGER) AS min_votes)
SELECT fl.min_votes, CAST(f.date_key // 10 * 10 AS INTEGER) AS decade, count(*) AS number_of_films
FROM floors fl JOIN fact_title_ratings f ON f.num_votes > fl.min_votes
JOIN dim_title d ON d.title_key = f.title_key
WHERE d.title_type = 'movie' AND f.average_rating > 6.0 AND f.average_rating < 10.0
GROUP BY ALL
