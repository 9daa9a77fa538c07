-- Rating and credit rows the fact build drops, with the first reason.
SELECT 'ratings' AS source_table, r.tconst, CAST(NULL AS INTEGER) AS ordering,
       CAST(NULL AS VARCHAR) AS nconst,
       CASE WHEN t.tconst IS NULL THEN 'unknown_title' ELSE 'no_start_year' END AS reason
FROM ratings r LEFT JOIN title_basics_import t ON t.tconst = r.tconst
WHERE t.tconst IS NULL OR t.startYear IS NULL
UNION ALL
SELECT 'principals', c.tconst, c.ordering, c.nconst,
       CASE WHEN t.tconst IS NULL THEN 'unknown_title' WHEN c.nconst IS NULL THEN 'null_person'
            ELSE 'unknown_person' END
FROM principals c LEFT JOIN title_basics_import t ON t.tconst = c.tconst
LEFT JOIN name_basics_import p ON p.nconst = c.nconst
WHERE t.tconst IS NULL OR c.nconst IS NULL OR p.nconst IS NULL
