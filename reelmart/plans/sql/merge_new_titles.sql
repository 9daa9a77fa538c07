-- Existing titles plus the first loadable dump row of each new tconst.
SELECT * FROM title_basics_import
UNION ALL
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres
FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY file_name, line_number) AS rn
      FROM loaded_title_basics_import)
WHERE rn = 1 AND tconst NOT IN (SELECT tconst FROM title_basics_import)
