-- NULL counts of every column declared NOT NULL.
SELECT 'akas' AS table_name, 'title_id' AS column_name, CAST(count(*) FILTER (WHERE title_id IS NULL) AS BIGINT) AS null_count FROM akas
UNION ALL SELECT 'akas', 'ordering', count(*) FILTER (WHERE ordering IS NULL) FROM akas
UNION ALL SELECT 'crew_import', 'tconst', count(*) FILTER (WHERE tconst IS NULL) FROM crew_import
UNION ALL SELECT 'episode', 'tconst', count(*) FILTER (WHERE tconst IS NULL) FROM episode
UNION ALL SELECT 'episode', 'parent_tconst', count(*) FILTER (WHERE parent_tconst IS NULL) FROM episode
UNION ALL SELECT 'name_basics_import', 'nconst', count(*) FILTER (WHERE nconst IS NULL) FROM name_basics_import
UNION ALL SELECT 'principals', 'tconst', count(*) FILTER (WHERE tconst IS NULL) FROM principals
UNION ALL SELECT 'principals', 'ordering', count(*) FILTER (WHERE ordering IS NULL) FROM principals
UNION ALL SELECT 'ratings', 'tconst', count(*) FILTER (WHERE tconst IS NULL) FROM ratings
UNION ALL SELECT 'title_basics_import', 'tconst', count(*) FILTER (WHERE tconst IS NULL) FROM title_basics_import
UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'year', count(*) FILTER (WHERE year IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'decade', count(*) FILTER (WHERE decade IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'century', count(*) FILTER (WHERE century IS NULL) FROM dim_date
UNION ALL SELECT 'dim_person', 'person_key', count(*) FILTER (WHERE person_key IS NULL) FROM dim_person
UNION ALL SELECT 'dim_person', 'nconstid', count(*) FILTER (WHERE nconstid IS NULL) FROM dim_person
UNION ALL SELECT 'dim_role', 'role_key', count(*) FILTER (WHERE role_key IS NULL) FROM dim_role
UNION ALL SELECT 'dim_title', 'title_key', count(*) FILTER (WHERE title_key IS NULL) FROM dim_title
UNION ALL SELECT 'dim_title', 'tconstid', count(*) FILTER (WHERE tconstid IS NULL) FROM dim_title
UNION ALL SELECT 'fact_title_principals', 'title_key', count(*) FILTER (WHERE title_key IS NULL) FROM fact_title_principals
UNION ALL SELECT 'fact_title_principals', 'person_key', count(*) FILTER (WHERE person_key IS NULL) FROM fact_title_principals
UNION ALL SELECT 'fact_title_principals', 'role_key', count(*) FILTER (WHERE role_key IS NULL) FROM fact_title_principals
UNION ALL SELECT 'fact_title_principals', 'principal_ordering', count(*) FILTER (WHERE principal_ordering IS NULL) FROM fact_title_principals
