-- Titles, votes and mean rating by broad type, decade and first genre, in all eight combinations.
SELECT concat_ws(',', CASE WHEN grouping(broad_type) = 0 THEN 'broad_type' END, CASE WHEN grouping(decade) = 0 THEN 'decade' END,
                 CASE WHEN grouping(genre) = 0 THEN 'genre' END) AS grouped_by,
       broad_type, decade, genre, count(title_key) AS number_of_titles, CAST(sum(num_votes) AS BIGINT) AS total_votes,
       CAST(CAST((20 * sum(CAST(average_rating * 10 AS BIGINT)) + count(average_rating)) // NULLIF(2 * count(average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_rating
FROM (SELECT t.broad_type, d.decade, t.genre_1 AS genre, f.*
      FROM fact_title_ratings f JOIN titles_broad t ON t.title_key = f.title_key JOIN dim_date d ON d.date_key = f.date_key)
GROUP BY CUBE (broad_type, decade, genre)
