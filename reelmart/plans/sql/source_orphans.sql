-- Title references of the import tables that name no title.
WITH refs AS (
    SELECT 'akas_title_id_fkey' AS constraint_name, title_id AS value FROM akas
    UNION ALL SELECT 'episode_parent_tconst_fkey', parent_tconst FROM episode
    UNION ALL SELECT 'episode_tconst_fkey', tconst FROM episode
    UNION ALL SELECT 'principals_tconst_fkey', tconst FROM principals
    UNION ALL SELECT 'ratings_tconst_fkey', tconst FROM ratings
)
SELECT constraint_name, value, count(*) AS referencing_rows
FROM refs WHERE value IS NOT NULL AND value NOT IN (SELECT tconst FROM title_basics_import)
GROUP BY constraint_name, value
