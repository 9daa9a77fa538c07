-- Sunburst nodes: All Titles, broad types and title types, untyped titles left out.
WITH typed AS (SELECT broad_type, title_type FROM titles_broad WHERE title_type IS NOT NULL)
SELECT 'All Titles' AS node, CAST(NULL AS VARCHAR) AS parent, 0 AS level,
       CAST(count(*) AS BIGINT) AS number_of_titles FROM typed
UNION ALL
SELECT broad_type, 'All Titles', 1, count(*) FROM typed GROUP BY broad_type
UNION ALL
SELECT title_type, broad_type, 2, count(*) FROM typed GROUP BY broad_type, title_type
