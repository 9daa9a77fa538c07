-- Declared source keys held by more than one import row.
SELECT 'title_basics_import' AS table_name, tconst AS id, CAST(NULL AS INTEGER) AS ordering,
       count(*) AS occurrences FROM title_basics_import GROUP BY tconst HAVING count(*) > 1
UNION ALL SELECT 'akas', title_id, ordering, count(*) FROM akas GROUP BY title_id, ordering HAVING count(*) > 1
UNION ALL SELECT 'crew_import', tconst, NULL, count(*) FROM crew_import GROUP BY tconst HAVING count(*) > 1
UNION ALL SELECT 'episode', tconst, NULL, count(*) FROM episode GROUP BY tconst HAVING count(*) > 1
UNION ALL SELECT 'ratings', tconst, NULL, count(*) FROM ratings GROUP BY tconst HAVING count(*) > 1
UNION ALL SELECT 'name_basics_import', nconst, NULL, count(*) FROM name_basics_import GROUP BY nconst HAVING count(*) > 1
UNION ALL SELECT 'principals', tconst, ordering, count(*) FROM principals GROUP BY tconst, ordering HAVING count(*) > 1
