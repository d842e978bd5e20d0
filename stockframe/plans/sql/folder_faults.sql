WITH ends AS (
    SELECT *, list_position(visited, beyond) AS cycle_starts FROM climbs
    QUALIFY depth = max(depth) OVER (PARTITION BY href)
)
SELECT href, name,
       CASE WHEN cycle_starts IS NULL THEN if(depth = 0, 'missing_parent', 'below_missing')
            ELSE if(cycle_starts = 1, 'in_cycle', 'below_cycle') END AS fault,
       coalesce(list_min(visited[cycle_starts:]), beyond) AS cause_href
FROM ends JOIN nodes USING (href)
WHERE beyond IS NOT NULL
