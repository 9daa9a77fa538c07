-- Repeated values of the warehouse's primary and unique keys.
SELECT 'dim_date' AS table_name, 'date_key' AS key_name, CAST(date_key AS VARCHAR) AS key_value,
       count(*) AS occurrences FROM dim_date GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'dim_person', 'person_key', CAST(person_key AS VARCHAR), count(*) FROM dim_person GROUP BY person_key HAVING count(*) > 1
UNION ALL SELECT 'dim_person', 'nconstid', nconstid, count(*) FROM dim_person GROUP BY nconstid HAVING count(*) > 1
UNION ALL SELECT 'dim_role', 'role_key', CAST(role_key AS VARCHAR), count(*) FROM dim_role GROUP BY role_key HAVING count(*) > 1
UNION ALL SELECT 'dim_role', 'category,job,character_name',
                 coalesce(category, '\N') || '|' || coalesce(job, '\N') || '|' || coalesce(character_name, '\N'),
                 count(*) FROM dim_role GROUP BY category, job, character_name HAVING count(*) > 1
UNION ALL SELECT 'dim_title', 'title_key', CAST(title_key AS VARCHAR), count(*) FROM dim_title GROUP BY title_key HAVING count(*) > 1
UNION ALL SELECT 'dim_title', 'tconstid', tconstid, count(*) FROM dim_title GROUP BY tconstid HAVING count(*) > 1
UNION ALL SELECT 'fact_title_principals', 'title_key,person_key,role_key,principal_ordering',
                 CAST(title_key AS VARCHAR) || '|' || CAST(person_key AS VARCHAR) || '|' ||
                 CAST(role_key AS VARCHAR) || '|' || CAST(principal_ordering AS VARCHAR),
                 count(*) FROM fact_title_principals
                 GROUP BY title_key, person_key, role_key, principal_ordering HAVING count(*) > 1
