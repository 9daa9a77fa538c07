-- Fact keys without a dimension row.
WITH refs AS (
    SELECT 'fact_title_ratings' AS table_name, 'title_key' AS column_name, CAST(title_key AS BIGINT) AS value
    FROM fact_title_ratings WHERE title_key NOT IN (SELECT title_key FROM dim_title)
    UNION ALL SELECT 'fact_title_ratings', 'date_key', date_key FROM fact_title_ratings
    WHERE date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL SELECT 'fact_title_principals', 'title_key', title_key FROM fact_title_principals
    WHERE title_key NOT IN (SELECT title_key FROM dim_title)
    UNION ALL SELECT 'fact_title_principals', 'person_key', person_key FROM fact_title_principals
    WHERE person_key NOT IN (SELECT person_key FROM dim_person)
    UNION ALL SELECT 'fact_title_principals', 'role_key', role_key FROM fact_title_principals
    WHERE role_key NOT IN (SELECT role_key FROM dim_role)
)
SELECT table_name, column_name, value, count(*) AS referencing_rows
FROM refs WHERE value IS NOT NULL GROUP BY ALL
