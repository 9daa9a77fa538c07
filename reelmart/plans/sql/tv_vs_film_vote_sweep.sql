-- Television against Film at every vote floor 0, 500, ..., 50000.
WITH floors AS (SELECT CAST(unnest(generate_series(0, 50000, 500)) AS INTEGER) AS min_votes)
SELECT fl.min_votes, d.broad_type, count(*) AS number_of_titles,
       CAST(CAST((20 * sum(CAST(f.average_rating * 10 AS BIGINT)) + count(f.average_rating))
                 // NULLIF(2 * count(f.average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2))
           AS overall_average_rating
FROM floors fl JOIN fact_title_ratings f ON f.num_votes > fl.min_votes
JOIN titles_broad d ON d.title_key = f.title_key
WHERE d.broad_type IN ('Television', 'Film')
GROUP BY fl.min_votes, d.broad_type
