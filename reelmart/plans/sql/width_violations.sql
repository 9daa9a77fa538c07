-- Text values longer than their declared width.
SELECT 'dim_person' AS table_name, 'primary_name' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(primary_name) > 255) AS BIGINT) AS violations FROM dim_person
UNION ALL SELECT 'dim_person', 'profession_1', 100, count(*) FILTER (WHERE length(profession_1) > 100) FROM dim_person
UNION ALL SELECT 'dim_person', 'profession_2', 100, count(*) FILTER (WHERE length(profession_2) > 100) FROM dim_person
UNION ALL SELECT 'dim_person', 'profession_3', 100, count(*) FILTER (WHERE length(profession_3) > 100) FROM dim_person
UNION ALL SELECT 'dim_role', 'job', 300, count(*) FILTER (WHERE length(job) > 300) FROM dim_role
UNION ALL SELECT 'dim_role', 'character_name', 500, count(*) FILTER (WHERE length(character_name) > 500) FROM dim_role
UNION ALL SELECT 'dim_title', 'title_type', 50, count(*) FILTER (WHERE length(title_type) > 50) FROM dim_title
UNION ALL SELECT 'dim_title', 'parent_tconst', 15, count(*) FILTER (WHERE length(parent_tconst) > 15) FROM dim_title
UNION ALL SELECT 'dim_title', 'title_language', 50, count(*) FILTER (WHERE length(title_language) > 50) FROM dim_title
UNION ALL SELECT 'dim_title', 'genre_1', 50, count(*) FILTER (WHERE length(genre_1) > 50) FROM dim_title
UNION ALL SELECT 'dim_title', 'genre_2', 50, count(*) FILTER (WHERE length(genre_2) > 50) FROM dim_title
UNION ALL SELECT 'dim_title', 'genre_3', 50, count(*) FILTER (WHERE length(genre_3) > 50) FROM dim_title
