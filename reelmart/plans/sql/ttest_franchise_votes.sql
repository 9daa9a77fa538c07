-- Votes of titles with a parent series against titles without one.
WITH rows_in AS (SELECT CAST(num_votes AS DOUBLE) AS x, parent_tconst IS NOT NULL AS in_a, parent_tconst IS NULL AS in_b FROM (SELECT f.average_rating, f.num_votes, d.* FROM fact_title_ratings f JOIN dim_title d ON d.title_key = f.title_key) WHERE TRUE),
g AS (SELECT count(x) FILTER (WHERE in_a) AS n_a, avg(x) FILTER (WHERE in_a) AS m_a,
             var_samp(x) FILTER (WHERE in_a) AS v_a,
             count(x) FILTER (WHERE in_b) AS n_b, avg(x) FILTER (WHERE in_b) AS m_b,
             var_samp(x) FILTER (WHERE in_b) AS v_b
      FROM rows_in)
SELECT (m_a - m_b) / NULLIF(sqrt(v_a / n_a + v_b / n_b), 0) AS t_statistic_franchise_vs_standalone_votes, n_a AS n_franchise, n_b AS n_standalone
FROM g WHERE n_a > 0 AND n_b > 0
