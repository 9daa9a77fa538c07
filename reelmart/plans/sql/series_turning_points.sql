-- The cut of each series' episodes whose sides' means differ most, weighted by both numbers of episodes.
WITH episodes AS (
    SELECT e.*, CAST(r.averageRating * 10 AS BIGINT) AS tenths
    FROM episode e JOIN ratings r ON r.tconst = e.tconst
    WHERE e.season_number IS NOT NULL AND e.episode_number IS NOT NULL AND r.averageRating IS NOT NULL
      AND e.tconst IN (SELECT tconst FROM title_basics_import)
),
cuts AS (
    SELECT *, CAST(sum(tenths) OVER before AS BIGINT) AS sum_a, count(*) OVER before AS a,
           CAST(sum(tenths) OVER (PARTITION BY parent_tconst) AS BIGINT) AS total, count(*) OVER (PARTITION BY parent_tconst) AS n
    FROM episodes
    WINDOW before AS (PARTITION BY parent_tconst ORDER BY season_number, episode_number, tconst
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
weights AS (
    SELECT *, CAST(sum_a * n - total * a AS HUGEINT) AS gap, CAST(a * (n - a) AS HUGEINT) AS ends FROM cuts WHERE a > 0
)
SELECT w.parent_tconst AS series_tconst, t.primaryTitle AS series_title, w.n AS number_of_episodes, w.tconst AS turning_tconst,
       w.season_number, w.episode_number, CAST(CAST((20 * (w.sum_a) + (w.a)) // (2 * (w.a)) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS rating_before,
       CAST(CAST((20 * (w.total - w.sum_a) + (w.n - w.a)) // (2 * (w.n - w.a)) AS DOUBLE) / 100 AS DECIMAL(4,2)) AS rating_after
FROM weights w JOIN title_basics_import t ON t.tconst = w.parent_tconst
WHERE w.gap <> 0
QUALIFY row_number() OVER (PARTITION BY w.parent_tconst
                           ORDER BY w.gap * w.gap // w.ends DESC, w.gap * w.gap % w.ends * 1000000000000000 // w.ends DESC, w.a) = 1
