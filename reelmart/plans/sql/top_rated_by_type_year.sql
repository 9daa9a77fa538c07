-- The top 15 rated titles of every title type and start year.
SELECT title_type, start_year, rank, primary_title, average_rating, num_votes
FROM (SELECT d.title_type, d.start_year, d.primary_title, f.average_rating, f.num_votes,
             CAST(row_number() OVER (PARTITION BY d.title_type, d.start_year
                  ORDER BY f.average_rating DESC NULLS FIRST, f.num_votes DESC,
                           d.primary_title) AS INTEGER) AS rank
      FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
      WHERE f.num_votes > 5000 AND d.title_type IS NOT NULL AND d.start_year IS NOT NULL)
WHERE rank <= 15
