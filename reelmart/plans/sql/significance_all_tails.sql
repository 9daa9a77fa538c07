-- The significance report for the two-tailed, left and right tails.
-- p-values follow the finite series for Student's t (Abramowitz and Stegun 26.7.3-4).
WITH all_tests AS (
    SELECT 'adult_rating' AS test, t_statistic_adult_vs_non_adult_rating AS t_statistic, CAST(n_non_adult AS BIGINT) AS n_a,
           CAST(n_adult AS BIGINT) AS n_b
    FROM (
        WITH rows_in AS (SELECT CAST(average_rating AS DOUBLE) AS x, NOT is_adult AS in_a, is_adult AS in_b FROM (SELECT f.average_rating, f.num_votes, d.* FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key) WHERE title_type = 'movie'),
        g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
                     var_samp(x) FILTER (WHERE in_a) AS v_a,
                     count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
                     var_samp(x) FILTER (WHERE in_b) AS v_b
              FROM rows_in)
        SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_adult_vs_non_adult_rating, n_a AS n_non_adult, n_b AS n_adult
        FROM g WHERE n_a > 0 AND n_b > 0
    )
    UNION ALL
    SELECT 'century_rating' AS test, t_statistic_century_rating_comparison AS t_statistic, CAST(n_19th AS BIGINT) AS n_a,
           CAST(n_20th AS BIGINT) AS n_b
    FROM (
        WITH rows_in AS (SELECT CAST(average_rating AS DOUBLE) AS x, start_year // 100 * 100 = 1800 AS in_a, start_year // 100 * 100 = 1900 AS in_b FROM (SELECT f.average_rating, f.num_votes, d.* FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key) WHERE title_type = 'movie'),
        g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
                     var_samp(x) FILTER (WHERE in_a) AS v_a,
                     count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
                     var_samp(x) FILTER (WHERE in_b) AS v_b
              FROM rows_in)
        SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_century_rating_comparison, n_a AS n_19th, n_b AS n_20th
        FROM g WHERE n_a > 0 AND n_b > 0
    )
    UNION ALL
    SELECT 'genre_votes' AS test, t_statistic_action_vs_comedy_votes AS t_statistic, CAST(n_action AS BIGINT) AS n_a,
           CAST(n_comedy AS BIGINT) AS n_b
    FROM (
        WITH rows_in AS (SELECT CAST(num_votes AS DOUBLE) AS x, genre_1 = 'Action' AS in_a, genre_1 = 'Comedy' AS in_b FROM (SELECT f.average_rating, f.num_votes, d.* FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key) WHERE title_type = 'movie'),
        g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
                     var_samp(x) FILTER (WHERE in_a) AS v_a,
                     count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
                     var_samp(x) FILTER (WHERE in_b) AS v_b
              FROM rows_in)
        SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_action_vs_comedy_votes, n_a AS n_action, n_b AS n_comedy
        FROM g WHERE n_a > 0 AND n_b > 0
    )
    UNION ALL
    SELECT 'series_lifespan' AS test, t_statistic_tv_series_lifespan AS t_statistic, CAST(n_1990s AS BIGINT) AS n_a,
           CAST(n_2010s AS BIGINT) AS n_b
    FROM (
        WITH rows_in AS (SELECT CAST(end_year - start_year AS DOUBLE) AS x, start_year // 10 * 10 = 1990 AS in_a, start_year // 10 * 10 = 2010 AS in_b FROM dim_title WHERE title_type = 'tvSeries' AND start_year IS NOT NULL AND end_year IS NOT NULL AND end_year >= start_year),
        g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
                     var_samp(x) FILTER (WHERE in_a) AS v_a,
                     count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
                     var_samp(x) FILTER (WHERE in_b) AS v_b
              FROM rows_in)
        SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_tv_series_lifespan, n_a AS n_1990s, n_b AS n_2010s
        FROM g WHERE n_a > 0 AND n_b > 0
    )
    UNION ALL
    SELECT 'franchise_votes' AS test, t_statistic_franchise_vs_standalone_votes AS t_statistic, CAST(n_franchise AS BIGINT) AS n_a,
           CAST(n_standalone AS BIGINT) AS n_b
    FROM (
        WITH rows_in AS (SELECT CAST(num_votes AS DOUBLE) AS x, parent_tconst IS NOT NULL AS in_a, parent_tconst IS NULL AS in_b FROM (SELECT f.average_rating, f.num_votes, d.* FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key) WHERE TRUE),
        g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
                     var_samp(x) FILTER (WHERE in_a) AS v_a,
                     count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
                     var_samp(x) FILTER (WHERE in_b) AS v_b
              FROM rows_in)
        SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_franchise_vs_standalone_votes, n_a AS n_franchise, n_b AS n_standalone
        FROM g WHERE n_a > 0 AND n_b > 0
    )
),
with_df AS (
    SELECT *, CAST(least(n_a, n_b) - 1 AS BIGINT) AS df FROM all_tests
),
angles AS (
    SELECT test, atan(abs(t_statistic) / sqrt(df)) AS th, df
    FROM with_df WHERE t_statistic IS NOT NULL AND df >= 1
),
series AS (
    SELECT a.test,
           sum(exp(lgamma((m + 1) / 2.0) - lgamma(m / 2.0 + 1)) / sqrt(pi()) * pow(cos(a.th), m)) AS s
    FROM angles a,
         LATERAL (SELECT unnest(generate_series(a.df % 2, a.df - 2, 2)) AS m) g
    GROUP BY a.test
),
two_tailed AS (
    SELECT a.test, 1 - (a.df % 2) * 2 * a.th / pi() - sin(a.th) * coalesce(s.s, 0) AS p2
    FROM angles a LEFT JOIN series s ON s.test = a.test
),
with_p AS (
    SELECT w.*, p.p2 FROM with_df w LEFT JOIN two_tailed p ON p.test = w.test
),
tails AS (SELECT unnest(['two-tailed', 'left', 'right']) AS tail),
per_tail AS (
    SELECT w.test, t.tail, w.t_statistic, w.n_a, w.n_b, w.df,
           CASE WHEN t.tail = 'two-tailed' THEN w.p2
                WHEN t.tail = 'left' THEN CASE WHEN w.t_statistic > 0 THEN 1 - w.p2 / 2 ELSE w.p2 / 2 END
                ELSE CASE WHEN w.t_statistic > 0 THEN w.p2 / 2 ELSE 1 - w.p2 / 2 END END AS p_value
    FROM with_p w, tails t
)
SELECT test, tail, t_statistic, n_a, n_b, df, p_value, p_value < 0.05 AS significant FROM per_tail
