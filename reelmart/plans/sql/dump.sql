-- Parsed dump lines, per kind, as the all-or-nothing import reads them.
-- Fields split on tab; a bare \N is NULL; then \\, \t, \n and \r decode, left to right.
dump_kinded AS (
    SELECT file_name, line_number, line,
           regexp_extract(file_name, '^(.*)\.[^.]+\.tsv$', 1) AS kind,
           string_split(line, chr(9)) AS f
    FROM dump_lines
),
parsed_akas AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 8 THEN 'field_count'
                WHEN null_title_id THEN 'null_required'
                WHEN null_ordering THEN 'null_required'
                WHEN (d_ordering IS NOT NULL AND (CASE WHEN regexp_full_match(d_ordering, '[+-]?[0-9]+') THEN TRY_CAST(d_ordering AS INTEGER) END) IS NULL) THEN 'bad_integer'
                WHEN (d_is_original_title IS NOT NULL AND (CASE WHEN lower(d_is_original_title) IN ('1', 't', 'true') THEN TRUE WHEN lower(d_is_original_title) IN ('0', 'f', 'false') THEN FALSE END) IS NULL) THEN 'bad_boolean' END AS reason,
           CASE WHEN n_fields <> 8 THEN NULL
                WHEN null_title_id THEN 'title_id'
                WHEN null_ordering THEN 'ordering'
                WHEN (d_ordering IS NOT NULL AND (CASE WHEN regexp_full_match(d_ordering, '[+-]?[0-9]+') THEN TRY_CAST(d_ordering AS INTEGER) END) IS NULL) THEN 'ordering'
                WHEN (d_is_original_title IS NOT NULL AND (CASE WHEN lower(d_is_original_title) IN ('1', 't', 'true') THEN TRUE WHEN lower(d_is_original_title) IN ('0', 'f', 'false') THEN FALSE END) IS NULL) THEN 'is_original_title' END AS field,
           CASE WHEN n_fields = 8 THEN title_id END AS title_id, CASE WHEN n_fields = 8 THEN ordering END AS ordering, CASE WHEN n_fields = 8 THEN title END AS title, CASE WHEN n_fields = 8 THEN region END AS region, CASE WHEN n_fields = 8 THEN language END AS language, CASE WHEN n_fields = 8 THEN types END AS types, CASE WHEN n_fields = 8 THEN attributes END AS attributes, CASE WHEN n_fields = 8 THEN is_original_title END AS is_original_title
    FROM (SELECT *, d_title_id AS title_id, CASE WHEN regexp_full_match(d_ordering, '[+-]?[0-9]+') THEN TRY_CAST(d_ordering AS INTEGER) END AS ordering, d_title AS title, d_region AS region, d_language AS language, d_types AS types, d_attributes AS attributes, CASE WHEN lower(d_is_original_title) IN ('1', 't', 'true') THEN TRUE WHEN lower(d_is_original_title) IN ('0', 'f', 'false') THEN FALSE END AS is_original_title
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_title_id, f[1] = '\N' AS null_title_id,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_ordering, f[2] = '\N' AS null_ordering,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_title, f[3] = '\N' AS null_title,
           CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_region, f[4] = '\N' AS null_region,
           CASE WHEN f[5] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[5], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_language, f[5] = '\N' AS null_language,
           CASE WHEN f[6] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[6], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_types, f[6] = '\N' AS null_types,
           CASE WHEN f[7] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[7], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_attributes, f[7] = '\N' AS null_attributes,
           CASE WHEN f[8] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[8], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_is_original_title, f[8] = '\N' AS null_is_original_title
                FROM dump_kinded WHERE kind = 'title.akas' AND line_number <> 1))
),
parsed_title_basics_import AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 9 THEN 'field_count'
                WHEN null_tconst THEN 'null_required'
                WHEN (d_isAdult IS NOT NULL AND (CASE WHEN lower(d_isAdult) IN ('1', 't', 'true') THEN TRUE WHEN lower(d_isAdult) IN ('0', 'f', 'false') THEN FALSE END) IS NULL) THEN 'bad_boolean'
                WHEN (d_startYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_startYear, '[+-]?[0-9]+') THEN TRY_CAST(d_startYear AS INTEGER) END) IS NULL) THEN 'bad_integer'
                WHEN (d_endYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_endYear, '[+-]?[0-9]+') THEN TRY_CAST(d_endYear AS INTEGER) END) IS NULL) THEN 'bad_integer'
                WHEN (d_runtimeMinutes IS NOT NULL AND (CASE WHEN regexp_full_match(d_runtimeMinutes, '[+-]?[0-9]+') THEN TRY_CAST(d_runtimeMinutes AS INTEGER) END) IS NULL) THEN 'bad_integer' END AS reason,
           CASE WHEN n_fields <> 9 THEN NULL
                WHEN null_tconst THEN 'tconst'
                WHEN (d_isAdult IS NOT NULL AND (CASE WHEN lower(d_isAdult) IN ('1', 't', 'true') THEN TRUE WHEN lower(d_isAdult) IN ('0', 'f', 'false') THEN FALSE END) IS NULL) THEN 'isAdult'
                WHEN (d_startYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_startYear, '[+-]?[0-9]+') THEN TRY_CAST(d_startYear AS INTEGER) END) IS NULL) THEN 'startYear'
                WHEN (d_endYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_endYear, '[+-]?[0-9]+') THEN TRY_CAST(d_endYear AS INTEGER) END) IS NULL) THEN 'endYear'
                WHEN (d_runtimeMinutes IS NOT NULL AND (CASE WHEN regexp_full_match(d_runtimeMinutes, '[+-]?[0-9]+') THEN TRY_CAST(d_runtimeMinutes AS INTEGER) END) IS NULL) THEN 'runtimeMinutes' END AS field,
           CASE WHEN n_fields = 9 THEN tconst END AS tconst, CASE WHEN n_fields = 9 THEN titleType END AS titleType, CASE WHEN n_fields = 9 THEN primaryTitle END AS primaryTitle, CASE WHEN n_fields = 9 THEN originalTitle END AS originalTitle, CASE WHEN n_fields = 9 THEN isAdult END AS isAdult, CASE WHEN n_fields = 9 THEN startYear END AS startYear, CASE WHEN n_fields = 9 THEN endYear END AS endYear, CASE WHEN n_fields = 9 THEN runtimeMinutes END AS runtimeMinutes, CASE WHEN n_fields = 9 THEN genres END AS genres
    FROM (SELECT *, d_tconst AS tconst, d_titleType AS titleType, d_primaryTitle AS primaryTitle, d_originalTitle AS originalTitle, CASE WHEN lower(d_isAdult) IN ('1', 't', 'true') THEN TRUE WHEN lower(d_isAdult) IN ('0', 'f', 'false') THEN FALSE END AS isAdult, CASE WHEN regexp_full_match(d_startYear, '[+-]?[0-9]+') THEN TRY_CAST(d_startYear AS INTEGER) END AS startYear, CASE WHEN regexp_full_match(d_endYear, '[+-]?[0-9]+') THEN TRY_CAST(d_endYear AS INTEGER) END AS endYear, CASE WHEN regexp_full_match(d_runtimeMinutes, '[+-]?[0-9]+') THEN TRY_CAST(d_runtimeMinutes AS INTEGER) END AS runtimeMinutes, d_genres AS genres
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_tconst, f[1] = '\N' AS null_tconst,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_titleType, f[2] = '\N' AS null_titleType,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_primaryTitle, f[3] = '\N' AS null_primaryTitle,
           CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_originalTitle, f[4] = '\N' AS null_originalTitle,
           CASE WHEN f[5] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[5], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_isAdult, f[5] = '\N' AS null_isAdult,
           CASE WHEN f[6] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[6], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_startYear, f[6] = '\N' AS null_startYear,
           CASE WHEN f[7] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[7], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_endYear, f[7] = '\N' AS null_endYear,
           CASE WHEN f[8] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[8], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_runtimeMinutes, f[8] = '\N' AS null_runtimeMinutes,
           CASE WHEN f[9] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[9], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_genres, f[9] = '\N' AS null_genres
                FROM dump_kinded WHERE kind = 'title.basics' AND line_number <> 1))
),
parsed_crew_import AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 3 THEN 'field_count'
                WHEN null_tconst THEN 'null_required' END AS reason,
           CASE WHEN n_fields <> 3 THEN NULL
                WHEN null_tconst THEN 'tconst' END AS field,
           CASE WHEN n_fields = 3 THEN tconst END AS tconst, CASE WHEN n_fields = 3 THEN directors END AS directors, CASE WHEN n_fields = 3 THEN writers END AS writers
    FROM (SELECT *, d_tconst AS tconst, d_directors AS directors, d_writers AS writers
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_tconst, f[1] = '\N' AS null_tconst,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_directors, f[2] = '\N' AS null_directors,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_writers, f[3] = '\N' AS null_writers
                FROM dump_kinded WHERE kind = 'title.crew' AND line_number <> 1))
),
parsed_episode AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 4 THEN 'field_count'
                WHEN null_tconst THEN 'null_required'
                WHEN null_parent_tconst THEN 'null_required'
                WHEN (d_season_number IS NOT NULL AND (CASE WHEN regexp_full_match(d_season_number, '[+-]?[0-9]+') THEN TRY_CAST(d_season_number AS INTEGER) END) IS NULL) THEN 'bad_integer'
                WHEN (d_episode_number IS NOT NULL AND (CASE WHEN regexp_full_match(d_episode_number, '[+-]?[0-9]+') THEN TRY_CAST(d_episode_number AS INTEGER) END) IS NULL) THEN 'bad_integer' END AS reason,
           CASE WHEN n_fields <> 4 THEN NULL
                WHEN null_tconst THEN 'tconst'
                WHEN null_parent_tconst THEN 'parent_tconst'
                WHEN (d_season_number IS NOT NULL AND (CASE WHEN regexp_full_match(d_season_number, '[+-]?[0-9]+') THEN TRY_CAST(d_season_number AS INTEGER) END) IS NULL) THEN 'season_number'
                WHEN (d_episode_number IS NOT NULL AND (CASE WHEN regexp_full_match(d_episode_number, '[+-]?[0-9]+') THEN TRY_CAST(d_episode_number AS INTEGER) END) IS NULL) THEN 'episode_number' END AS field,
           CASE WHEN n_fields = 4 THEN tconst END AS tconst, CASE WHEN n_fields = 4 THEN parent_tconst END AS parent_tconst, CASE WHEN n_fields = 4 THEN season_number END AS season_number, CASE WHEN n_fields = 4 THEN episode_number END AS episode_number
    FROM (SELECT *, d_tconst AS tconst, d_parent_tconst AS parent_tconst, CASE WHEN regexp_full_match(d_season_number, '[+-]?[0-9]+') THEN TRY_CAST(d_season_number AS INTEGER) END AS season_number, CASE WHEN regexp_full_match(d_episode_number, '[+-]?[0-9]+') THEN TRY_CAST(d_episode_number AS INTEGER) END AS episode_number
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_tconst, f[1] = '\N' AS null_tconst,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_parent_tconst, f[2] = '\N' AS null_parent_tconst,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_season_number, f[3] = '\N' AS null_season_number,
           CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_episode_number, f[4] = '\N' AS null_episode_number
                FROM dump_kinded WHERE kind = 'title.episode' AND line_number <> 1))
),
parsed_ratings AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 3 THEN 'field_count'
                WHEN null_tconst THEN 'null_required'
                WHEN (d_averageRating IS NOT NULL AND (CASE WHEN regexp_full_match(d_averageRating, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(d_averageRating AS DECIMAL(3,1)) END) IS NULL) THEN 'bad_decimal'
                WHEN (d_numVotes IS NOT NULL AND (CASE WHEN regexp_full_match(d_numVotes, '[+-]?[0-9]+') THEN TRY_CAST(d_numVotes AS INTEGER) END) IS NULL) THEN 'bad_integer' END AS reason,
           CASE WHEN n_fields <> 3 THEN NULL
                WHEN null_tconst THEN 'tconst'
                WHEN (d_averageRating IS NOT NULL AND (CASE WHEN regexp_full_match(d_averageRating, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(d_averageRating AS DECIMAL(3,1)) END) IS NULL) THEN 'averageRating'
                WHEN (d_numVotes IS NOT NULL AND (CASE WHEN regexp_full_match(d_numVotes, '[+-]?[0-9]+') THEN TRY_CAST(d_numVotes AS INTEGER) END) IS NULL) THEN 'numVotes' END AS field,
           CASE WHEN n_fields = 3 THEN tconst END AS tconst, CASE WHEN n_fields = 3 THEN averageRating END AS averageRating, CASE WHEN n_fields = 3 THEN numVotes END AS numVotes
    FROM (SELECT *, d_tconst AS tconst, CASE WHEN regexp_full_match(d_averageRating, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(d_averageRating AS DECIMAL(3,1)) END AS averageRating, CASE WHEN regexp_full_match(d_numVotes, '[+-]?[0-9]+') THEN TRY_CAST(d_numVotes AS INTEGER) END AS numVotes
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_tconst, f[1] = '\N' AS null_tconst,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_averageRating, f[2] = '\N' AS null_averageRating,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_numVotes, f[3] = '\N' AS null_numVotes
                FROM dump_kinded WHERE kind = 'title.ratings' AND line_number <> 1))
),
parsed_name_basics_import AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 6 THEN 'field_count'
                WHEN null_nconst THEN 'null_required'
                WHEN (d_birthYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_birthYear, '[+-]?[0-9]+') THEN TRY_CAST(d_birthYear AS INTEGER) END) IS NULL) THEN 'bad_integer'
                WHEN (d_deathYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_deathYear, '[+-]?[0-9]+') THEN TRY_CAST(d_deathYear AS INTEGER) END) IS NULL) THEN 'bad_integer' END AS reason,
           CASE WHEN n_fields <> 6 THEN NULL
                WHEN null_nconst THEN 'nconst'
                WHEN (d_birthYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_birthYear, '[+-]?[0-9]+') THEN TRY_CAST(d_birthYear AS INTEGER) END) IS NULL) THEN 'birthYear'
                WHEN (d_deathYear IS NOT NULL AND (CASE WHEN regexp_full_match(d_deathYear, '[+-]?[0-9]+') THEN TRY_CAST(d_deathYear AS INTEGER) END) IS NULL) THEN 'deathYear' END AS field,
           CASE WHEN n_fields = 6 THEN nconst END AS nconst, CASE WHEN n_fields = 6 THEN primaryName END AS primaryName, CASE WHEN n_fields = 6 THEN birthYear END AS birthYear, CASE WHEN n_fields = 6 THEN deathYear END AS deathYear, CASE WHEN n_fields = 6 THEN primaryProfession END AS primaryProfession, CASE WHEN n_fields = 6 THEN knownForTitles END AS knownForTitles
    FROM (SELECT *, d_nconst AS nconst, d_primaryName AS primaryName, CASE WHEN regexp_full_match(d_birthYear, '[+-]?[0-9]+') THEN TRY_CAST(d_birthYear AS INTEGER) END AS birthYear, CASE WHEN regexp_full_match(d_deathYear, '[+-]?[0-9]+') THEN TRY_CAST(d_deathYear AS INTEGER) END AS deathYear, d_primaryProfession AS primaryProfession, d_knownForTitles AS knownForTitles
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_nconst, f[1] = '\N' AS null_nconst,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_primaryName, f[2] = '\N' AS null_primaryName,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_birthYear, f[3] = '\N' AS null_birthYear,
           CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_deathYear, f[4] = '\N' AS null_deathYear,
           CASE WHEN f[5] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[5], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_primaryProfession, f[5] = '\N' AS null_primaryProfession,
           CASE WHEN f[6] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[6], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_knownForTitles, f[6] = '\N' AS null_knownForTitles
                FROM dump_kinded WHERE kind = 'name.basics' AND line_number <> 1))
),
parsed_principals AS (
    SELECT file_name, line_number, line,
           CASE WHEN n_fields <> 6 THEN 'field_count'
                WHEN null_tconst THEN 'null_required'
                WHEN null_ordering THEN 'null_required'
                WHEN (d_ordering IS NOT NULL AND (CASE WHEN regexp_full_match(d_ordering, '[+-]?[0-9]+') THEN TRY_CAST(d_ordering AS INTEGER) END) IS NULL) THEN 'bad_integer' END AS reason,
           CASE WHEN n_fields <> 6 THEN NULL
                WHEN null_tconst THEN 'tconst'
                WHEN null_ordering THEN 'ordering'
                WHEN (d_ordering IS NOT NULL AND (CASE WHEN regexp_full_match(d_ordering, '[+-]?[0-9]+') THEN TRY_CAST(d_ordering AS INTEGER) END) IS NULL) THEN 'ordering' END AS field,
           CASE WHEN n_fields = 6 THEN tconst END AS tconst, CASE WHEN n_fields = 6 THEN ordering END AS ordering, CASE WHEN n_fields = 6 THEN nconst END AS nconst, CASE WHEN n_fields = 6 THEN category END AS category, CASE WHEN n_fields = 6 THEN job END AS job, CASE WHEN n_fields = 6 THEN characters END AS characters
    FROM (SELECT *, d_tconst AS tconst, CASE WHEN regexp_full_match(d_ordering, '[+-]?[0-9]+') THEN TRY_CAST(d_ordering AS INTEGER) END AS ordering, d_nconst AS nconst, d_category AS category, d_job AS job, d_characters AS characters
          FROM (SELECT file_name, line_number, line, len(f) AS n_fields,
                       CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_tconst, f[1] = '\N' AS null_tconst,
           CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_ordering, f[2] = '\N' AS null_ordering,
           CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_nconst, f[3] = '\N' AS null_nconst,
           CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_category, f[4] = '\N' AS null_category,
           CASE WHEN f[5] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[5], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_job, f[5] = '\N' AS null_job,
           CASE WHEN f[6] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[6], '\\'), lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END AS d_characters, f[6] = '\N' AS null_characters
                FROM dump_kinded WHERE kind = 'title.principals' AND line_number <> 1))
),
dump_bad_lines AS (
    SELECT file_name, line_number, reason, field, line FROM parsed_akas WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, reason, field, line FROM parsed_title_basics_import WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, reason, field, line FROM parsed_crew_import WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, reason, field, line FROM parsed_episode WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, reason, field, line FROM parsed_ratings WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, reason, field, line FROM parsed_name_basics_import WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, reason, field, line FROM parsed_principals WHERE reason IS NOT NULL
    UNION ALL SELECT file_name, line_number, 'unknown_kind', NULL, line FROM dump_kinded
    WHERE kind NOT IN ('title.akas', 'title.basics', 'title.crew', 'title.episode', 'title.ratings',
                       'name.basics', 'title.principals') AND line_number <> 1
),
dump_file_outcomes AS (
    SELECT f.file_name, f.kind, CAST(f.file_lines AS BIGINT) AS file_lines,
           CAST(f.data_lines AS BIGINT) AS data_lines,
           CASE WHEN b.first_bad_line IS NULL THEN 'loaded' ELSE 'failed' END AS status,
           CAST(b.first_bad_line AS BIGINT) AS first_bad_line,
           CAST(CASE WHEN b.first_bad_line IS NULL THEN f.data_lines ELSE 0 END AS BIGINT) AS loaded_rows
    FROM (SELECT file_name, kind, count(*) AS file_lines,
                 count(*) FILTER (WHERE line_number <> 1) AS data_lines
          FROM dump_kinded GROUP BY file_name, kind) f
    LEFT JOIN (SELECT file_name, min(line_number) AS first_bad_line FROM dump_bad_lines
               GROUP BY file_name) b ON b.file_name = f.file_name
),
loaded_akas AS (
    SELECT file_name, line_number, title_id, ordering, title, region, language, types, attributes, is_original_title FROM parsed_akas
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
),
loaded_title_basics_import AS (
    SELECT file_name, line_number, tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres FROM parsed_title_basics_import
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
),
loaded_crew_import AS (
    SELECT file_name, line_number, tconst, directors, writers FROM parsed_crew_import
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
),
loaded_episode AS (
    SELECT file_name, line_number, tconst, parent_tconst, season_number, episode_number FROM parsed_episode
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
),
loaded_ratings AS (
    SELECT file_name, line_number, tconst, averageRating, numVotes FROM parsed_ratings
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
),
loaded_name_basics_import AS (
    SELECT file_name, line_number, nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles FROM parsed_name_basics_import
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
),
loaded_principals AS (
    SELECT file_name, line_number, tconst, ordering, nconst, category, job, characters FROM parsed_principals
    WHERE reason IS NULL AND file_name NOT IN (SELECT file_name FROM dump_bad_lines)
)
