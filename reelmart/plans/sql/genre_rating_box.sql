-- Box-plot figures of well-voted movie ratings per first genre.
WITH r AS (
    SELECT d.genre_1 AS genre, CAST(f.average_rating AS DOUBLE) AS v
    FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
    WHERE d.title_type = 'movie' AND f.num_votes > 5000 AND d.genre_1 IS NOT NULL
      AND f.average_rating IS NOT NULL
),
q AS (
    SELECT genre, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM r GROUP BY genre
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.genre, CAST(b.n AS BIGINT) AS n, b.q1, b.median, b.q3,
       least(min(r.v) FILTER (WHERE r.v >= b.lo), b.q1) AS whisker_low,
       greatest(max(r.v) FILTER (WHERE r.v <= b.hi), b.q3) AS whisker_high,
       CAST(count(*) FILTER (WHERE r.v < b.lo OR r.v > b.hi) AS BIGINT) AS n_outliers
FROM b JOIN r ON r.genre = b.genre
GROUP BY b.genre, b.n, b.q1, b.median, b.q3
ORDER BY b.genre
