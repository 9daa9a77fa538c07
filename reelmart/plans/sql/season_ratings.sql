-- Rated episodes and exact mean rating per season of one series title.
SELECT e.season_number, count(*) AS number_of_episodes, CAST(CAST((20 * sum(CAST(f.average_rating * 10 AS BIGINT)) + count(f.average_rating)) // NULLIF(2 * count(f.average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS season_rating
FROM fact_title_ratings f JOIN dim_title e ON e.title_key = f.title_key
JOIN dim_title s ON s.tconstid = e.parent_tconst
WHERE s.primary_title = 'Velmora Nights Live' AND e.season_number IS NOT NULL
GROUP BY e.season_number ORDER BY e.season_number
