-- Title counts by broad type and type, with subtotals and the grand total.
SELECT broad_type, title_type, CAST(number_of_titles AS BIGINT) AS number_of_titles
FROM (SELECT broad_type, title_type, count(*) AS number_of_titles,
             GROUPING(broad_type, title_type) AS level
      FROM titles_broad GROUP BY ROLLUP (broad_type, title_type))
ORDER BY broad_type NULLS LAST, title_type NULLS LAST, level
