-- The person dimension as tab-separated lines, NULL as empty, special values quoted.
WITH q AS (
    SELECT person_key, nconstid, primary_name, birth_year, death_year,
           profession_1, profession_2, profession_3 FROM dim_person
)
SELECT concat_ws(chr(9),
    coalesce(CAST(person_key AS VARCHAR), ''),
    CASE WHEN nconstid IS NULL THEN '' WHEN regexp_matches(nconstid, '[\t\n\r"]')
         THEN '"' || replace(nconstid, '"', '""') || '"' ELSE nconstid END,
    CASE WHEN primary_name IS NULL THEN '' WHEN regexp_matches(primary_name, '[\t\n\r"]')
         THEN '"' || replace(primary_name, '"', '""') || '"' ELSE primary_name END,
    coalesce(CAST(birth_year AS VARCHAR), ''),
    coalesce(CAST(death_year AS VARCHAR), ''),
    CASE WHEN profession_1 IS NULL THEN '' WHEN regexp_matches(profession_1, '[\t\n\r"]')
         THEN '"' || replace(profession_1, '"', '""') || '"' ELSE profession_1 END,
    CASE WHEN profession_2 IS NULL THEN '' WHEN regexp_matches(profession_2, '[\t\n\r"]')
         THEN '"' || replace(profession_2, '"', '""') || '"' ELSE profession_2 END,
    CASE WHEN profession_3 IS NULL THEN '' WHEN regexp_matches(profession_3, '[\t\n\r"]')
         THEN '"' || replace(profession_3, '"', '""') || '"' ELSE profession_3 END) AS line
FROM q
