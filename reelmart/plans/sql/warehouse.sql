-- The warehouse tables, derived from the import tables.
staged_titles AS (
    SELECT tconst, titleType AS title_type, primaryTitle AS primary_title,
           originalTitle AS original_title, isAdult AS is_adult, startYear AS start_year,
           endYear AS end_year, CAST(runtimeMinutes AS BIGINT) AS runtime_minutes,
           CASE WHEN genres IS NULL THEN NULL WHEN genres = '' THEN []::VARCHAR[]
                ELSE string_split(genres, ',') END AS genres
    FROM title_basics_import
),
staged_people AS (
    SELECT nconst, primaryName AS primary_name, birthYear AS birth_year, deathYear AS death_year,
           CASE WHEN knownForTitles IS NULL THEN NULL WHEN knownForTitles = '' THEN []::VARCHAR[]
                ELSE string_split(knownForTitles, ',') END AS known_for_titles,
           CASE WHEN primaryProfession IS NULL THEN NULL WHEN primaryProfession = '' THEN []::VARCHAR[]
                ELSE string_split(primaryProfession, ',') END AS primary_profession
    FROM name_basics_import
),
original_title_rows AS (
    SELECT title_id, language FROM akas WHERE is_original_title
),
dim_date AS (
    SELECT CAST(y AS INTEGER) AS date_key, CAST(y AS INTEGER) AS year,
           CAST(y // 10 * 10 AS INTEGER) AS decade, CAST(y // 100 * 100 AS INTEGER) AS century
    FROM (SELECT unnest(generate_series(lo, hi)) AS y
          FROM (SELECT min(startYear) AS lo, max(startYear) AS hi FROM title_basics_import)
          WHERE lo IS NOT NULL)
),
dim_person AS (
    SELECT CAST(row_number() OVER (ORDER BY nconst) AS BIGINT) AS person_key, nconst AS nconstid,
           primary_name, birth_year, death_year, primary_profession[1] AS profession_1,
           primary_profession[2] AS profession_2, primary_profession[3] AS profession_3
    FROM staged_people
),
dim_role AS (
    SELECT CAST(row_number() OVER (ORDER BY category NULLS FIRST, job NULLS FIRST,
                                   character_name NULLS FIRST) AS BIGINT) AS role_key,
           category, job, character_name
    FROM (SELECT DISTINCT category, job, characters AS character_name FROM principals)
),
dim_title AS (
    SELECT CAST(row_number() OVER (ORDER BY t.tconst, o.language NULLS FIRST) AS BIGINT) AS title_key,
           t.tconst AS tconstid, t.title_type, e.parent_tconst, t.primary_title, t.original_title,
           o.language AS title_language, t.is_adult, t.start_year, t.end_year,
           e.episode_number, e.season_number,
           t.genres[1] AS genre_1, t.genres[2] AS genre_2, t.genres[3] AS genre_3
    FROM staged_titles t
    LEFT JOIN episode e ON e.tconst = t.tconst
    LEFT JOIN original_title_rows o ON o.title_id = t.tconst
),
fact_title_ratings AS (
    SELECT d.title_key, d.start_year AS date_key, r.averageRating AS average_rating,
           r.numVotes AS num_votes
    FROM ratings r JOIN dim_title d ON d.tconstid = r.tconst
    WHERE d.start_year IS NOT NULL
),
fact_title_principals AS (
    SELECT d.title_key, p.person_key, ro.role_key, c.ordering AS principal_ordering
    FROM principals c
    JOIN dim_title d ON d.tconstid = c.tconst
    JOIN dim_person p ON p.nconstid = c.nconst
    JOIN dim_role ro ON ro.category IS NOT DISTINCT FROM c.category
                    AND ro.job IS NOT DISTINCT FROM c.job
                    AND ro.character_name IS NOT DISTINCT FROM c.characters
),
titles_broad AS (
    SELECT *, CASE WHEN title_type IN ('tvEpisode', 'tvMiniSeries', 'tvMovie', 'tvPilot', 'tvSeries',
                                       'tvShort', 'tvSpecial') THEN 'Television'
                   WHEN title_type IN ('movie', 'short', 'video') THEN 'Film'
                   ELSE 'Other' END AS broad_type
    FROM dim_title
),
credit_pairs AS (
    SELECT f.title_key, p.primary_name, ro.category, r.average_rating, r.num_votes
    FROM fact_title_principals f
    JOIN fact_title_ratings r ON r.title_key = f.title_key
    JOIN dim_person p ON p.person_key = f.person_key
    JOIN dim_role ro ON ro.role_key = f.role_key
)
