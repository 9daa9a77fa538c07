-- Known-for title ids of people that name no title.
WITH items AS (
    SELECT unnest(string_split(knownForTitles, ',')) AS value FROM name_basics_import
    WHERE knownForTitles IS NOT NULL AND knownForTitles <> ''
)
SELECT value, count(*) AS referencing_rows FROM items
WHERE value <> '' AND value NOT IN (SELECT tconst FROM title_basics_import)
GROUP BY value
