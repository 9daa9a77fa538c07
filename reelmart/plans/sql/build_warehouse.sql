-- Row counts of the six warehouse tables.
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'dim_person', count(*) FROM dim_person
UNION ALL SELECT 'dim_role', count(*) FROM dim_role
UNION ALL SELECT 'dim_title', count(*) FROM dim_title
UNION ALL SELECT 'fact_title_ratings', count(*) FROM fact_title_ratings
UNION ALL SELECT 'fact_title_principals', count(*) FROM fact_title_principals
