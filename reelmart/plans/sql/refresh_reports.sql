-- Row counts of the dashboard tables, each computed with default parameters.
SELECT 'top15_rated_titles' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT CAST(row_number() OVER (ORDER BY f.average_rating DESC NULLS FIRST, f.num_votes DESC,
                                       d.primary_title) AS INTEGER) AS rank,
               d.primary_title, f.average_rating, f.num_votes
        FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
        WHERE d.title_type = 'movie' AND d.start_year = 2019 AND f.num_votes > 5000
        ORDER BY rank LIMIT 15
    )
UNION ALL
SELECT 'title_type_rollup' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT broad_type, title_type, CAST(number_of_titles AS BIGINT) AS number_of_titles
        FROM (SELECT broad_type, title_type, count(*) AS number_of_titles,
                     GROUPING(broad_type, title_type) AS level
              FROM titles_broad GROUP BY ROLLUP (broad_type, title_type))
        ORDER BY broad_type NULLS LAST, title_type NULLS LAST, level
    )
UNION ALL
SELECT 'title_hierarchy' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        WITH typed AS (SELECT broad_type, title_type FROM titles_broad WHERE title_type IS NOT NULL)
        SELECT 'All Titles' AS node, CAST(NULL AS VARCHAR) AS parent, 0 AS level,
               CAST(count(*) AS BIGINT) AS number_of_titles FROM typed
        UNION ALL
        SELECT broad_type, 'All Titles', 1, count(*) FROM typed GROUP BY broad_type
        UNION ALL
        SELECT title_type, broad_type, 2, count(*) FROM typed GROUP BY broad_type, title_type
    )
UNION ALL
SELECT 'tv_vs_film' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT d.broad_type, count(*) AS number_of_titles, CAST(CAST((20 * sum(CAST(f.average_rating * 10 AS BIGINT)) + count(f.average_rating)) // NULLIF(2 * count(f.average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS overall_average_rating
        FROM fact_title_ratings f JOIN titles_broad d ON d.title_key = f.title_key
        WHERE f.num_votes > 5000 AND d.broad_type IN ('Television', 'Film')
        GROUP BY d.broad_type
        ORDER BY overall_average_rating DESC NULLS FIRST
    )
UNION ALL
SELECT 'top15_person_leaderboard' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        WITH board AS (
            SELECT primary_name, count(DISTINCT title_key) AS number_of_titles,
                   CAST(CAST((20 * sum(CAST(average_rating * 10 AS BIGINT)) + count(average_rating)) // NULLIF(2 * count(average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_ratings_of_titles
            FROM credit_pairs WHERE num_votes > 5000
            GROUP BY primary_name HAVING count(DISTINCT title_key) >= 5
        )
        SELECT CAST(row_number() OVER (ORDER BY number_of_titles DESC,
                    average_ratings_of_titles DESC NULLS FIRST, primary_name NULLS LAST) AS INTEGER) AS rank,
               primary_name, number_of_titles, average_ratings_of_titles
        FROM board ORDER BY rank LIMIT 15
    )
UNION ALL
SELECT 'top15_leaderboard_by_role' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        WITH board AS (
            SELECT primary_name, count(DISTINCT title_key) AS number_of_titles,
                   CAST(CAST((20 * sum(CAST(average_rating * 10 AS BIGINT)) + count(average_rating)) // NULLIF(2 * count(average_rating), 0) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS average_ratings_of_titles
            FROM credit_pairs WHERE num_votes > 5000 AND category = 'director'
            GROUP BY primary_name HAVING count(DISTINCT title_key) >= 5
        )
        SELECT CAST(row_number() OVER (ORDER BY number_of_titles DESC,
                    average_ratings_of_titles DESC NULLS FIRST, primary_name NULLS LAST) AS INTEGER) AS rank,
               primary_name, number_of_titles, average_ratings_of_titles
        FROM board ORDER BY rank LIMIT 15
    )
UNION ALL
SELECT 'films_per_decade' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT dd.decade, count(*) AS number_of_films
        FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
        JOIN dim_date dd ON dd.date_key = f.date_key
        WHERE d.title_type = 'movie' AND f.num_votes > 5000
          AND f.average_rating > 6.0 AND f.average_rating < 10.0
        GROUP BY dd.decade ORDER BY dd.decade
    )
UNION ALL
SELECT 'genre_ratings' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT d.genre_1 AS genre, f.average_rating AS rating, f.num_votes AS votes
        FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key
        WHERE d.title_type = 'movie' AND f.num_votes > 5000 AND d.genre_1 IS NOT NULL
        ORDER BY genre
    )
UNION ALL
SELECT 'genre_rating_box' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    )
UNION ALL
SELECT 'significance_report' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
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
        )
        SELECT test, t_statistic, n_a, n_b, df, p2 AS p_value, p2 < 0.05 AS significant
        FROM with_p
    )
