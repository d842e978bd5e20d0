WITH counted AS (
    SELECT age, href, folder_href, coalesce(stock, 0) AS stock
    FROM filed_items SEMI JOIN items_by_href USING (row_id)
),
ends AS (
    SELECT href AS item, n.stock, unnest([o.folder_href, n.folder_href]) AS place, unnest([false, true]) AS is_new
    FROM counted n JOIN counted o USING (href)
    WHERE n.age = 1 AND o.age = 2 AND o.folder_href IS DISTINCT FROM n.folder_href
),
touched AS (
    SELECT item, above, stock, bool_or(NOT is_new) AS was_in, bool_or(is_new) AS is_in
    FROM ends JOIN climbs ON href = place
    GROUP BY ALL
)
SELECT above AS folder_href, count(*) FILTER (NOT was_in) AS moved_in, count(*) FILTER (NOT is_in) AS moved_out,
       count(*) FILTER (was_in AND is_in) AS moved_within,
       sum(if(was_in, 0, stock)) AS stock_in, sum(if(is_in, 0, stock)) AS stock_out
FROM touched
GROUP BY above
