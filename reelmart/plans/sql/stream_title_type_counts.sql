-- Title counts by broad type and title type, no subtotals.
SELECT CASE WHEN titleType IN ('tvEpisode', 'tvMiniSeries', 'tvMovie', 'tvPilot', 'tvSeries',
                               'tvShort', 'tvSpecial') THEN 'Television'
            WHEN titleType IN ('movie', 'short', 'video') THEN 'Film' ELSE 'Other' END AS broad_type,
       titleType AS title_type, CAST(count(*) AS BIGINT) AS number_of_titles
FROM title_basics_import GROUP BY ALL
