-- Rated titles per broad type and order of magnitude of their votes.
SELECT broad_type, CAST(pow(10, k) AS BIGINT) AS votes_from, CAST(pow(10, k + 1) AS BIGINT) AS votes_to,
       count(*) AS titles,
       CAST(CAST((20 * sum(CAST(average_rating * 10 AS BIGINT)) + count(average_rating))
                 // NULLIF(2 * count(average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS mean_rating
FROM (SELECT d.broad_type, length(CAST(f.num_votes AS VARCHAR)) - 1 AS k, f.average_rating
      FROM fact_title_ratings f JOIN titles_broad d ON d.title_key = f.title_key
      WHERE f.num_votes > 0)
GROUP BY broad_type, k
