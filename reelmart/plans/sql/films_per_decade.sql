-- Well-voted movies rated strictly between 6.0 and 10.0, per decade.
SELECT dd.decade, count(*) AS number_of_films
FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
JOIN dim_date dd ON dd.date_key = f.date_key
WHERE d.title_type = 'movie' AND f.num_votes > 5000
  AND f.average_rating > 6.0 AND f.average_rating < 10.0
GROUP BY dd.decade ORDER BY dd.decade
