-- Per title type of rated titles: count, mean and sample variance of ratings.
SELECT d.title_type, count(f.average_rating) AS n,
       avg(CAST(f.average_rating AS DOUBLE)) AS mean,
       var_samp(CAST(f.average_rating AS DOUBLE)) AS variance
FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
GROUP BY d.title_type
