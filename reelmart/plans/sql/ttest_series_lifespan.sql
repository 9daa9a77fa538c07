-- Run length of TV series begun in the 1990s against the 2010s.
WITH rows_in AS (SELECT CAST(end_year - start_year AS DOUBLE) AS x, start_year // 10 * 10 = 1990 AS in_a, start_year // 10 * 10 = 2010 AS in_b FROM dim_title WHERE title_type = 'tvSeries' AND start_year IS NOT NULL AND end_year IS NOT NULL AND end_year >= start_year),
g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
             var_samp(x) FILTER (WHERE in_a) AS v_a,
             count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
             var_samp(x) FILTER (WHERE in_b) AS v_b
      FROM rows_in)
SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_tv_series_lifespan, n_a AS n_1990s, n_b AS n_2010s
FROM g WHERE n_a > 0 AND n_b > 0
