-- Every key that the loadable dump rows add or change, with the fields that differ; the last sent row counts.
WITH compared AS (
    SELECT 'title_basics_import' AS table_name, s.tconst AS id, NULL AS ordering, bool_or(e.tconst IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.titleType IS DISTINCT FROM e.titleType) THEN 'titleType' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.primaryTitle IS DISTINCT FROM e.primaryTitle) THEN 'primaryTitle' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.originalTitle IS DISTINCT FROM e.originalTitle) THEN 'originalTitle' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.isAdult IS DISTINCT FROM e.isAdult) THEN 'isAdult' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.startYear IS DISTINCT FROM e.startYear) THEN 'startYear' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.endYear IS DISTINCT FROM e.endYear) THEN 'endYear' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.runtimeMinutes IS DISTINCT FROM e.runtimeMinutes) THEN 'runtimeMinutes' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.genres IS DISTINCT FROM e.genres) THEN 'genres' END
           ] AS fields
    FROM (SELECT * FROM loaded_title_basics_import
          QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN title_basics_import e ON s.tconst = e.tconst
    GROUP BY s.tconst
    UNION ALL
    SELECT 'akas' AS table_name, s.title_id AS id, s.ordering AS ordering, bool_or(e.title_id IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.title_id IS NOT NULL AND s.title IS DISTINCT FROM e.title) THEN 'title' END,
               CASE WHEN bool_or(e.title_id IS NOT NULL AND s.region IS DISTINCT FROM e.region) THEN 'region' END,
               CASE WHEN bool_or(e.title_id IS NOT NULL AND s.language IS DISTINCT FROM e.language) THEN 'language' END,
               CASE WHEN bool_or(e.title_id IS NOT NULL AND s.types IS DISTINCT FROM e.types) THEN 'types' END,
               CASE WHEN bool_or(e.title_id IS NOT NULL AND s.attributes IS DISTINCT FROM e.attributes) THEN 'attributes' END,
               CASE WHEN bool_or(e.title_id IS NOT NULL AND s.is_original_title IS DISTINCT FROM e.is_original_title) THEN 'is_original_title' END
           ] AS fields
    FROM (SELECT * FROM loaded_akas
          QUALIFY row_number() OVER (PARTITION BY title_id, ordering ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN akas e ON s.title_id = e.title_id AND s.ordering = e.ordering
    GROUP BY s.title_id, s.ordering
    UNION ALL
    SELECT 'crew_import' AS table_name, s.tconst AS id, NULL AS ordering, bool_or(e.tconst IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.directors IS DISTINCT FROM e.directors) THEN 'directors' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.writers IS DISTINCT FROM e.writers) THEN 'writers' END
           ] AS fields
    FROM (SELECT * FROM loaded_crew_import
          QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN crew_import e ON s.tconst = e.tconst
    GROUP BY s.tconst
    UNION ALL
    SELECT 'episode' AS table_name, s.tconst AS id, NULL AS ordering, bool_or(e.tconst IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.parent_tconst IS DISTINCT FROM e.parent_tconst) THEN 'parent_tconst' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.season_number IS DISTINCT FROM e.season_number) THEN 'season_number' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.episode_number IS DISTINCT FROM e.episode_number) THEN 'episode_number' END
           ] AS fields
    FROM (SELECT * FROM loaded_episode
          QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN episode e ON s.tconst = e.tconst
    GROUP BY s.tconst
    UNION ALL
    SELECT 'ratings' AS table_name, s.tconst AS id, NULL AS ordering, bool_or(e.tconst IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.averageRating IS DISTINCT FROM e.averageRating) THEN 'averageRating' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.numVotes IS DISTINCT FROM e.numVotes) THEN 'numVotes' END
           ] AS fields
    FROM (SELECT * FROM loaded_ratings
          QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN ratings e ON s.tconst = e.tconst
    GROUP BY s.tconst
    UNION ALL
    SELECT 'name_basics_import' AS table_name, s.nconst AS id, NULL AS ordering, bool_or(e.nconst IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.nconst IS NOT NULL AND s.primaryName IS DISTINCT FROM e.primaryName) THEN 'primaryName' END,
               CASE WHEN bool_or(e.nconst IS NOT NULL AND s.birthYear IS DISTINCT FROM e.birthYear) THEN 'birthYear' END,
               CASE WHEN bool_or(e.nconst IS NOT NULL AND s.deathYear IS DISTINCT FROM e.deathYear) THEN 'deathYear' END,
               CASE WHEN bool_or(e.nconst IS NOT NULL AND s.primaryProfession IS DISTINCT FROM e.primaryProfession) THEN 'primaryProfession' END,
               CASE WHEN bool_or(e.nconst IS NOT NULL AND s.knownForTitles IS DISTINCT FROM e.knownForTitles) THEN 'knownForTitles' END
           ] AS fields
    FROM (SELECT * FROM loaded_name_basics_import
          QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN name_basics_import e ON s.nconst = e.nconst
    GROUP BY s.nconst
    UNION ALL
    SELECT 'principals' AS table_name, s.tconst AS id, s.ordering AS ordering, bool_or(e.tconst IS NOT NULL) AS known,
           [
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.nconst IS DISTINCT FROM e.nconst) THEN 'nconst' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.category IS DISTINCT FROM e.category) THEN 'category' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.job IS DISTINCT FROM e.job) THEN 'job' END,
               CASE WHEN bool_or(e.tconst IS NOT NULL AND s.characters IS DISTINCT FROM e.characters) THEN 'characters' END
           ] AS fields
    FROM (SELECT * FROM loaded_principals
          QUALIFY row_number() OVER (PARTITION BY tconst, ordering ORDER BY file_name DESC, line_number DESC) = 1) s
    LEFT JOIN principals e ON s.tconst = e.tconst AND s.ordering = e.ordering
    GROUP BY s.tconst, s.ordering
)
SELECT table_name, id, CAST(ordering AS INTEGER) AS ordering, CASE WHEN known THEN 'changed' ELSE 'new' END AS change,
       CAST(list_filter(fields, lambda f: f IS NOT NULL) AS VARCHAR[]) AS changed_fields
FROM compared
WHERE NOT known OR len(list_filter(fields, lambda f: f IS NOT NULL)) > 0
