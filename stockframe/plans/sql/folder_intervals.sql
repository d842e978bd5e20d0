WITH in_cycle AS (SELECT href FROM climbs WHERE beyond = href),
starts AS (
    SELECT href FROM nodes WHERE parent_href IS NULL OR parent_href NOT IN (SELECT href FROM nodes)
    UNION
    SELECT min(above) FROM climbs SEMI JOIN in_cycle USING (href) GROUP BY href
),
tour AS (
    SELECT href, row_number() OVER (ORDER BY sort_key) AS position FROM climbs WHERE above IN (FROM starts)
)
SELECT own.href, own.position, min(below.position) AS first, max(below.position) AS last
FROM tour own JOIN climbs c ON c.above = own.href JOIN tour below ON below.href = c.href
GROUP BY ALL
