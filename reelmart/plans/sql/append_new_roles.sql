-- The role dimension plus new dump roles, keyed above the current maximum.
WITH fresh AS (
    SELECT DISTINCT category, job, characters AS character_name FROM loaded_principals p
    WHERE NOT EXISTS (SELECT 1 FROM dim_role r
                      WHERE r.category IS NOT DISTINCT FROM p.category
                        AND r.job IS NOT DISTINCT FROM p.job
                        AND r.character_name IS NOT DISTINCT FROM p.characters)
)
SELECT role_key, category, job, character_name FROM dim_role
UNION ALL
SELECT CAST((SELECT coalesce(max(role_key), 0) FROM dim_role)
            + row_number() OVER (ORDER BY category NULLS FIRST, job NULLS FIRST,
                                 character_name NULLS FIRST) AS BIGINT),
       category, job, character_name
FROM fresh
