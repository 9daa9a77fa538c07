-- The 15 best-rated credited titles of one name in one role, ranked.
SELECT CAST(row_number() OVER (ORDER BY c.average_rating DESC NULLS FIRST, c.num_votes DESC,
                               d.primary_title) AS INTEGER) AS rank,
       d.primary_title, c.average_rating, c.num_votes
FROM credit_pairs c JOIN dim_title d ON d.title_key = c.title_key
WHERE c.primary_name = 'Oskavel Trennant' AND c.category = 'self'
ORDER BY rank LIMIT 15
