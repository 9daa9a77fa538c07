-- Seasons whose episode numbers have holes.
SELECT parent_tconst AS series_tconst, season_number,
       CAST(count(DISTINCT episode_number) AS BIGINT) AS episodes,
       max(episode_number) AS last_episode,
       CAST(max(episode_number) - count(DISTINCT episode_number) AS BIGINT) AS missing_episodes
FROM dim_title
WHERE parent_tconst IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
  AND episode_number >= 1
GROUP BY parent_tconst, season_number
HAVING max(episode_number) - count(DISTINCT episode_number) > 0
