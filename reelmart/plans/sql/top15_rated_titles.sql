-- The first 15 best-rated movies of 2019 above the vote floor, ranked.
SELECT CAST(row_number() OVER (ORDER BY f.average_rating DESC NULLS FIRST, f.num_votes DESC,
                               d.primary_title) AS INTEGER) AS rank,
       d.primary_title, f.average_rating, f.num_votes
FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
WHERE d.title_type = 'movie' AND d.start_year = 2019 AND f.num_votes > 5000
ORDER BY rank LIMIT 15
